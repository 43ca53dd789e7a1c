"""Check that operator output is unchanged when broadcasting is disabled and a third of the rows share a hot key."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from barlake.llm.capture_index import find_captures_by_url
from barlake.llm.embedding_dedup import find_near_duplicate_vectors
from barlake.llm.licenses import scan_licenses
from barlake.llm.minhash_dedup import near_duplicates
from barlake.llm.sharding import assign_balanced_shards, text_size
from barlake.llm.surrogates import replace_personal_data
from barlake.llm.warc import read_records, write_archive
from barlake.operators import joins
from barlake.sources import scratch
from tests.llm.support import documents, replace_random_words, random_text, table
from tests.support import collect_sorted_rows

# The email address is fictitious.
HOT_TEXT = (
    f"{random_text(0)}. Write to jo@mail.example.com.\nReleased under the MIT License."
)
NEAR_DUPLICATES = [replace_random_words(random_text(1), 1, seed) for seed in range(20)]
TEXTS = [
    *[HOT_TEXT] * 20,
    *NEAR_DUPLICATES,
    *map(random_text, range(2, 18)),
    *["ab", None] * 2,
]


def run_minhash_dedup(spark):
    return near_duplicates(documents(spark, enumerate(TEXTS)))


def run_embedding_dedup(spark):
    rng = np.random.default_rng(0)
    vectors = np.vstack(
        [1 + 0.2 * rng.standard_normal((30, 16)), rng.standard_normal((60, 16))]
    ).tolist()
    df = table(
        spark,
        list(enumerate(vectors)),
        vec_id=pa.int64(),
        embedding=pa.list_(pa.float64()),
    )
    return find_near_duplicate_vectors(df)


def run_license_scan(spark):
    files = [("one", f"src/{i}.txt", text) for i, text in enumerate(TEXTS)]
    files += [
        ("one", "LICENSE", HOT_TEXT),
        *((repo, f"{n}/a.py", "") for repo in ("one", None) for n in range(9)),
    ]
    return scan_licenses(
        table(spark, files, repo=pa.string(), path=pa.string(), text=pa.string())
    )


def shards(spark):
    return assign_balanced_shards(
        documents(spark, enumerate(TEXTS)), 8, text_size(), ["doc_id"], F.col("text")
    )


def archive(spark):
    rows = [
        (page_id, f"https://example.org/{page_id}", text)
        for page_id, text in enumerate(TEXTS)
    ]
    pages = table(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())
    archive_dir = scratch.scratch_path(spark, "archive")
    write_archive(pages, archive_dir)
    return read_records(find_captures_by_url(pages, archive_dir), archive_dir)


def surrogates(spark):
    return replace_personal_data(documents(spark, enumerate(TEXTS)), "made up").select(
        "doc_id", "text"
    )


@pytest.mark.parametrize(
    "operator",
    [
        run_minhash_dedup,
        run_embedding_dedup,
        run_license_scan,
        shards,
        archive,
        surrogates,
    ],
)
def test_hot_key_isolation_does_not_change_results(spark, monkeypatch, operator):
    expected = collect_sorted_rows(operator(spark))
    monkeypatch.setattr(scratch, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "MAX_ROWS_PER_KEY", 5)
    assert collect_sorted_rows(operator(spark)) == expected
