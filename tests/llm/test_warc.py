import base64
import gzip
import hashlib
import re

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from barlake.llm.capture_index import (
    find_captures_by_prefix,
    find_captures_by_url,
    url_key,
)
from barlake.llm.warc import payload_digest, read_records, write_archive
from barlake.session import temporary_default_conf
from tests.llm.support import random_text, table
from tests.support import collect_sorted_rows

HOT_URL = "http://hot.example.org/"
PAGES = [
    (0, "https://www.example.com/a", "<p>é</p>\r\n\r\nWARC/1.1\r\n\r\n"),
    *[(1, "http://example.com/b?y=1&x=2", random_text(1, 200_000))] * 2,
    (2, "http://blog.example.com/a b\r\nWARC-Type: x ", None),
    (3, None, ""),
    *((i, HOT_URL, f"version {i % 3}") for i in range(9, 70)),
    *((i, f"http://site{i}.example.net/", random_text(i)) for i in range(100, 160)),
    (None, "not a url", "version 0"),
]


def pages(spark, rows):
    return table(
        spark,
        rows,
        ["payload", "record"],
        page_id=pa.int64(),
        url=pa.string(),
        html=pa.string(),
    )


def ids(captures):
    return [page_id for (page_id,) in collect_sorted_rows(captures, "page_id")]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("web archive")
    with temporary_default_conf(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        write_archive(
            pages(spark, PAGES), str(archive_dir), file_bytes=10_000, block_lines=4
        )
    return archive_dir


def test_round_trip_through_the_index(spark, archive):
    def make_expected_row(page_id, url, html):
        original_id = next(
            other_id for other_id, _, text in PAGES if (text or "") == (html or "")
        )
        payload = (html or "").encode()
        type_and_reference = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        return (
            page_id,
            url,
            *type_and_reference,
            payload,
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )

    records = read_records(
        find_captures_by_url(pages(spark, PAGES), str(archive)), str(archive)
    )
    actual = collect_sorted_rows(
        records.withColumn("digest", payload_digest(F.col("payload")))
    )
    assert actual == [make_expected_row(*page) for page in PAGES]


def test_files_can_be_read_sequentially_without_the_index(archive):
    headers = []
    for file in archive.glob("records/*.warc.gz"):
        data = gzip.decompress(file.read_bytes())
        assert data.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo")
        while data:
            header, data = data.split(b"\r\n\r\n", 1)
            headers.append(dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode())))
            data = data[int(headers[-1]["Content-Length"]) + 4 :]
    response_ids = {
        header["WARC-Record-ID"]
        for header in headers
        if header["WARC-Type"] == "response"
    }
    assert sum(header["WARC-Type"] != "warcinfo" for header in headers) == len(PAGES)
    assert {
        header["WARC-Refers-To"]
        for header in headers
        if header["WARC-Type"] == "revisit"
    } <= response_ids


def test_lookups_by_url_host_and_domain(spark, archive):
    urls = pages(
        spark,
        [
            (0, url, "")
            for url in (
                "EXAMPLE.com:80/b?x=2&y=1#top",
                HOT_URL,
                HOT_URL,
                "http://absent.org",
                "zz",
            )
        ],
    )
    assert ids(find_captures_by_url(urls, str(archive))) == [1, 1, *range(9, 70)]
    assert ids(find_captures_by_prefix(spark, "com,example)", str(archive))) == [
        0,
        1,
        1,
    ]
    assert ids(find_captures_by_prefix(spark, "net,example,", str(archive))) == list(
        range(100, 160)
    )


def test_url_keys(spark):
    expected_keys = {
        "https://www.Example.org:443/A?y=1&x=2#top": "org,example)/a?x=2&y=1",
        "http://user@a.b.c:8080": "c,b,a:8080)/",
        None: ")/",
    }
    assert tuple(
        spark.range(1).select(*(url_key(F.lit(url)) for url in expected_keys)).first()
    ) == tuple(expected_keys.values())


def test_small_payloads_are_not_deduplicated_and_corruption_is_detected(
    spark, tmp_path
):
    pages_df = pages(
        spark,
        [
            (1, HOT_URL, "tiny"),
            (2, HOT_URL, "tiny"),
            (3, HOT_URL, "large"),
            (4, HOT_URL, "large"),
        ],
    )
    write_archive(pages_df, str(tmp_path), min_revisit_bytes=5)
    captures = find_captures_by_url(pages_df, str(tmp_path))
    actual = collect_sorted_rows(
        read_records(captures, str(tmp_path)), "page_id", "refers_to"
    )
    assert actual == [(1, None), (2, None), (3, None), (4, 3)]
    # Simulate a corrupt index in which the revisit record references itself.
    with pytest.raises(PythonException, match="fails its digest"):
        read_records(
            captures.withColumn("original", F.col("record")), str(tmp_path)
        ).collect()


def test_empty_archive_returns_no_records(spark, tmp_path):
    write_archive(pages(spark, []), str(tmp_path))
    assert (
        read_records(
            find_captures_by_url(pages(spark, PAGES), str(tmp_path)), str(tmp_path)
        ).count()
        == 0
    )
