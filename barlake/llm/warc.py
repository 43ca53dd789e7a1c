"""Read and write WARC 1.1 web archives with deduplicated payloads and random access to records.

An archive is a folder: ``records`` holds the WARC files, in which every record is a gzip member, and ``index``
and ``manifest`` hold the capture index, which stores each record's location.
"""

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from contextlib import closing
from datetime import UTC, datetime
from functools import lru_cache
from itertools import chain
from string import ascii_uppercase, digits, punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barlake.llm.capture_index import BLOCK_LINES, LOCATION_SCHEMA, write_index
from barlake.llm.task_files import RangeReader, create, generate_file_name
from barlake.llm.texts import use_small_batches
from barlake.operators.joins import join_skewed, join_lookup
from barlake.operators.series import map_batches
from barlake.sources.files import qualify_path
from barlake.sources.scratch import materialize

# File rollover size recommended by the WARC standard.
FILE_BYTES = 10**9

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_BATCH_BYTES = 1 << 21
_WRITE_RESULT_SCHEMA = f"page_id bigint, url string, digest string, record {LOCATION_SCHEMA}, is_revisit boolean"
_READ_RESULT_SCHEMA = (
    "page_id bigint, url string, record_type string, refers_to bigint, payload binary"
)


class CorruptRecordError(ValueError):
    """Raised when the record at an indexed location fails its integrity check."""


def payload_digest(payload: Column) -> Column:
    """Return the payload's SHA-1 digest in upper-case Base32, as used in WARC headers."""
    hex_chunks = F.regexp_extract_all(F.sha1(payload), F.lit(".{10}"), 0)
    base32hex = F.array_join(
        F.transform(hex_chunks, lambda chunk: F.lpad(F.conv(chunk, 16, 32), 8, "0")), ""
    )
    return F.translate(
        base32hex, (digits + ascii_uppercase)[:32], ascii_uppercase + "234567"
    )


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    file_bytes: int = FILE_BYTES,
    block_lines: int = BLOCK_LINES,
) -> None:
    """Write one record per row (``page_id``, ``url``, ``html``) to a new archive and build its index.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the first page by id (nulls last) and URL
    becomes a response record and the rest become revisits. Exact duplicates of the response row are also responses.
    Null html is written as an empty payload, and a null URL as ``about:blank``. Other columns are ignored.
    """
    spark = pages.sparkSession
    use_small_batches(spark)
    folder, timestamp = qualify_path(spark, folder), (
        captured_at or datetime.now(UTC)
    ).astimezone(UTC)
    date = f"{timestamp:%Y-%m-%dT%H:%M:%SZ}"
    schema = to_arrow_schema(StructType.fromDDL(_WRITE_RESULT_SCHEMA))

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        for first_row in rows:
            yield from _to_record_batches(
                _write_file(chain([first_row], rows), folder, date, file_bytes), schema
            )

    written = materialize(
        map_batches(
            _with_originals(pages, min_revisit_bytes), write_files, _WRITE_RESULT_SCHEMA
        )
    )
    responses = written.where("NOT is_revisit")
    revisits = written.where("is_revisit")
    originals = materialize(
        responses.groupBy("digest").agg(F.min("record").alias("original"))
    )
    captures = join_skewed(revisits, originals, ["digest"]).unionByName(
        responses, allowMissingColumns=True
    )
    write_index(
        captures.drop("is_revisit"), folder, f"{timestamp:%Y%m%d%H%M%S}", block_lines
    )


def read_records(captures: DataFrame, folder: str) -> DataFrame:
    """Fetch the records for ``captures`` from an index lookup, using byte-range reads.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to`` (the original response's page id, for revisits)
    and ``payload``. Revisit payloads are read from the original response. A digest mismatch raises an error.
    """
    folder, schema = qualify_path(captures.sparkSession, folder), to_arrow_schema(
        StructType.fromDDL(_READ_RESULT_SCHEMA)
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        yield from _to_record_batches(_read_captures(rows, folder), schema)

    locations = materialize(captures.select("url", "record", "original"))
    return map_batches(
        locations.repartitionByRange("record").sortWithinPartitions("record"),
        read_partition,
        _READ_RESULT_SCHEMA,
    )


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page with its ``payload`` and, for revisits, the ``original`` page it duplicates."""
    payloads = pages.selectExpr(
        "CAST(page_id AS BIGINT) AS page_id",
        "make_valid_utf8(url) AS url",
        "binary(coalesce(html, '')) AS payload",
    ).selectExpr(
        "*",
        "unhex(sha1(payload)) AS sha1",
        "struct(page_id IS NULL AS unnamed, page_id, url) AS page",
    )
    original = F.min(
        F.when(F.length("payload") >= min_revisit_bytes, F.col("page"))
    ).alias("original")
    duplicates = (
        payloads.groupBy("sha1")
        .agg(original, F.count("*").alias("copies"))
        .where("copies > 1")
    )
    return join_lookup(
        payloads, duplicates, ["sha1"], "left", counted_in="copies"
    ).selectExpr(
        "page_id", "url", "payload", "IF(original <=> page, NULL, original) AS original"
    )


def _write_file(
    pages: Iterator[dict], folder: str, date: str, file_bytes: int
) -> Iterator[dict]:
    """Write pages to one file until the input ends or ``file_bytes`` is reached, yielding each record's location."""
    name = f"{generate_file_name('records')}.warc.gz"
    warcinfo_fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    with create(folder, name) as file:
        offset = file.write(
            _serialize_record(
                warcinfo_fields,
                b"software: barlake\r\nformat: WARC File Format 1.1\r\n",
            )
        )
        for page in pages:
            digest = _payload_digest(page["payload"])
            location = {
                "file": name,
                "offset": offset,
                "length": file.write(_build_page_record(page, digest, date)),
            }
            is_revisit = page["original"] is not None
            yield dict(
                page_id=page["page_id"],
                url=page["url"],
                digest=digest,
                record=location,
                is_revisit=is_revisit,
            )
            offset += location["length"]
            if offset >= file_bytes:
                return


def _build_page_record(page: dict, digest: str, date: str) -> bytes:
    payload = page["payload"]
    original = page["original"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest, date),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
    return _serialize_record(
        fields, http_header.encode() + _BLANK_LINE + (b"" if original else payload)
    )


def _read_captures(captures: Iterator[dict], folder: str) -> Iterator[dict]:
    with closing(RangeReader(folder)) as sequential_reader, closing(
        RangeReader(folder)
    ) as original_reader:

        @lru_cache(maxsize=4)
        def read_original_payload(name: str, offset: int, length: int) -> bytes:
            return _parse_record(original_reader.read(name, offset, length))[1]

        for capture in captures:
            fields, payload = _parse_record(
                sequential_reader.read(*capture["record"].values())
            )
            if fields["WARC-Type"] == "revisit":
                payload = read_original_payload(*capture["original"].values())
            if _payload_digest(payload) != fields.get("WARC-Payload-Digest"):
                raise CorruptRecordError(
                    f"The payload of the record at {capture['record']} fails its digest."
                )
            page_id, refers_to = (
                int(fields[n]) if n in fields else None
                for n in ("Page-ID", "Refers-To-Page-ID")
            )
            yield {
                "page_id": page_id,
                "url": capture["url"],
                "record_type": fields["WARC-Type"],
                "refers_to": refers_to,
                "payload": payload,
            }


def _serialize_record(fields: dict, block: bytes) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    return gzip.compress(
        b"".join([header, _BLANK_LINE, block, _BLANK_LINE]), 1, mtime=0
    )


def _parse_record(gzip_member: bytes) -> tuple[dict[str, str], bytes]:
    """Decompress a record and return its WARC header fields and HTTP body."""
    header, _, rest = gzip.decompress(gzip_member).partition(_BLANK_LINE)
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    return fields, rest[: int(fields["Content-Length"])].partition(_BLANK_LINE)[2]


def _payload_digest(payload: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}"


def _target_uri(page: dict) -> str:
    return quote(page["url"] or "about:blank", safe=punctuation)


def _record_id(page: dict, digest: str, date: str) -> str:
    """Build a deterministic record id, so that a revisit can reference its response without a lookup."""
    name = f"{page['page_id']} {page['url']} {digest} {date}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _to_record_batches(
    rows: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row.get("payload", b"")) + 256
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
