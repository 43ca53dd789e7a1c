"""Check the built-in corpus queries on the sample tables against pure Python reference implementations."""

import base64
import hashlib
import math
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from barlake.llm import queries
from tests.llm.support import split_words
from tests.llm.test_minhash_dedup import brute_force_dedup
from tests.support import collect_sorted_rows


def read_column_by_id(data_dir, table_name, id_col, value_col):
    return dict(
        sorted(
            zip(
                *pq.read_table(
                    f"{data_dir}/{table_name}.parquet", columns=[id_col, value_col]
                )
                .to_pydict()
                .values()
            )
        )
    )


@pytest.fixture(scope="module")
def texts(sample_dir):
    return read_column_by_id(sample_dir, "documents", "doc_id", "text")


def test_document_duplicates(spark, sample_dir, texts):
    assert collect_sorted_rows(
        queries.document_duplicates(spark, sample_dir)
    ) == brute_force_dedup(list(texts.values()), 2)


def test_document_shards(spark, sample_dir, texts):
    shards = queries.document_shards(spark, sample_dir)
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    ]
    assert collect_sorted_rows(shards, "doc_id", "size", "text_crc32") == expected
    sizes = [size for _, size, _ in expected]
    target_size = pytest.approx(sum(sizes) / 8, abs=max(sizes))
    assert collect_sorted_rows(shards.groupBy("shard").sum("size")) == [
        (shard, target_size) for shard in range(8)
    ]


def test_language_model_scores(spark, sample_dir, texts):
    tokens_by_doc = {
        doc_id: [*split_words(text), "end"] for doc_id, text in texts.items()
    }
    held_out = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2}
    counts = Counter(
        token
        for doc_id, tokens in tokens_by_doc.items()
        if doc_id not in held_out
        for token in tokens
    )
    smoothed_total = counts.total() + len(counts) + 1
    expected = [
        (
            doc_id,
            doc_id in held_out,
            len(tokens),
            pytest.approx(
                sum(math.log10((counts[t] + 1) / smoothed_total) for t in tokens)
            ),
        )
        for doc_id, tokens in tokens_by_doc.items()
    ]
    scores = queries.language_model_scores(spark, sample_dir)
    assert (
        collect_sorted_rows(scores, "doc_id", "held_out", "n_tokens", "base_score")
        == expected
    )
    bits = -sum(
        score for (score,) in collect_sorted_rows(scores.where("held_out"), "score")
    ) / math.log10(2)
    assert bits < 3 * sum(len(texts[doc_id].encode()) for doc_id in held_out)


def test_archived_pages(spark, sample_dir):
    expected, first_id_by_html = [], {}
    for page_id, html in read_column_by_id(
        sample_dir, "pages", "page_id", "html"
    ).items():
        first_id = first_id_by_html.setdefault(html, page_id)
        digest = base64.b32encode(hashlib.sha1(html.encode()).digest())
        warc_fields = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected.append((page_id, len(html.encode()), digest.decode(), *warc_fields))
    assert collect_sorted_rows(queries.archived_pages(spark, sample_dir)) == expected


def test_piece_encoding(spark, sample_dir, texts):
    assert collect_sorted_rows(
        queries.piece_encoding(spark, sample_dir), "doc_id", "round_trip"
    ) == [(i, True) for i in texts]


def test_benchmark_leaks(spark, sample_dir, texts):
    items = read_column_by_id(sample_dir, "benchmark", "item_id", "text")
    exact_matches = {
        (doc_id, item_id)
        for doc_id, text in texts.items()
        for item_id in items
        if items[item_id] in text
    }
    actual = set(
        collect_sorted_rows(
            queries.benchmark_leaks(spark, sample_dir), "doc_id", "item_id"
        )
    )
    assert exact_matches <= actual
    assert len(actual) <= 1.2 * len(exact_matches)
