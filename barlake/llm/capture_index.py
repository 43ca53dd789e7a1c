"""A two-level index that maps URLs to capture locations in a web archive.

Index lines use the CDXJ format and are sorted by a key that starts with the reversed host, so a site's pages
are contiguous. Each task writes its key range as gzip blocks, plus a sparse block index with one line per
block. A lookup binary-searches the block index, reads only the blocks that may contain the key, and
binary-searches those. Only the manifest, which has one row per task, is collected to the driver.
"""

import gzip
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from contextlib import closing
from functools import lru_cache
from itertools import chain, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm.task_files import RangeReader, create, generate_file_name
from barlake.operators.groups import map_groups
from barlake.operators.series import map_batches
from barlake.sources.files import qualify_path

BLOCK_LINES = 1000

# ``record`` is the capture's location. For a revisit, ``original`` locates the record that holds the payload.
LOCATION_SCHEMA = "struct<file: string, offset: bigint, length: bigint>"
CAPTURE_SCHEMA = f"page_id bigint, url string, digest string, record {LOCATION_SCHEMA}, original {LOCATION_SCHEMA}"

_MANIFEST_SCHEMA = "first string, last string, part string"
_MAX_UNICODE_CHAR = chr(0x10FFFF)
_URL_PATTERN = r"(?s)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\d*\.)?(\[[^\]]*\]|[^/?#:]*)(:\d*)?([^?#]*)\??([^#]*)"


def url_key(url: Column) -> Column:
    """``https://www.Example.org:443/A?y=1&x=2#top`` has the key ``org,example)/a?x=2&y=1``.

    Any text has a key, and null has that of the empty URL.
    """
    normalised_url = F.regexp_replace(
        F.lower(F.trim(F.coalesce(url, F.lit("")))), r"[\x00-\x20]", "%20"
    )
    host, port, path, query = (
        F.regexp_extract(normalised_url, _URL_PATTERN, group) for group in (1, 2, 3, 4)
    )
    return F.concat(
        F.array_join(F.reverse(F.array_remove(F.split(host, r"\."), "")), ","),
        F.regexp_replace(port, "^:(80|443)?$", ""),
        F.lit(")"),
        F.regexp_replace(path, "^$", "/"),
        F.regexp_replace(
            F.array_join(F.sort_array(F.split(query, "&")), "&"), "^(?=.)", "?"
        ),
    )


def write_index(
    captures: DataFrame, folder: str, timestamp: str, block_lines: int = BLOCK_LINES
) -> None:
    """Index ``CAPTURE_SCHEMA`` rows. Writing the manifest, which must not already exist, commits the index."""
    folder = qualify_path(captures.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = chain.from_iterable(batch["line"].to_pylist() for batch in batches)
        block = list(islice(lines, block_lines))
        if not block:
            return
        part = generate_file_name("index")
        first_key = _parse_line_key(block[0])
        with create(folder, f"{part}.cdxj.gz") as data_file, create(
            folder, f"{part}.idx"
        ) as index_file:
            while block:
                last_key, gzipped = _parse_line_key(block[-1]), gzip.compress(
                    "\n".join([*block, ""]).encode(), 6, mtime=0
                )
                index_file.write(
                    f"{_parse_line_key(block[0])} {last_key} {data_file.tell()} {len(gzipped)}\n".encode()
                )
                data_file.write(gzipped)
                block = list(islice(lines, block_lines))
        yield pa.record_batch(
            {"first": [first_key], "last": [last_key], "part": [part]}
        )

    entries = captures.select(
        url_key(F.col("url")).alias("key"), F.to_json(F.struct("*")).alias("fields")
    )
    sorted_entries = entries.repartitionByRange("key", "fields").sortWithinPartitions(
        "key", "fields"
    )
    lines = sorted_entries.select(
        F.concat_ws(" ", "key", F.lit(timestamp), "fields").alias("line")
    )
    map_batches(lines, write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{folder}/manifest"
    )


def find_captures_by_url(urls: DataFrame, folder: str) -> DataFrame:
    """Return one ``CAPTURE_SCHEMA`` row per capture whose key matches the key of any input ``url``."""
    keys = urls.select(url_key(F.col("url")).alias("low")).distinct()
    return _scan_key_ranges(
        keys.repartitionByRange("low")
        .sortWithinPartitions("low")
        .selectExpr("low", "low AS high"),
        folder,
    )


def find_captures_by_prefix(spark: SparkSession, prefix: str, folder: str) -> DataFrame:
    """Find captures by key prefix, e.g. ``org,example)`` for a host or ``org,example,`` for its subdomains."""
    bounds = F.lit(prefix).alias("low"), F.lit(prefix + _MAX_UNICODE_CHAR).alias("high")
    return _scan_key_ranges(spark.range(1, numPartitions=1).select(*bounds), folder)


def _scan_key_ranges(ranges: DataFrame, folder: str) -> DataFrame:
    """Return captures in any inclusive ``low`` to ``high`` key range. Hot keys are spread across tasks by block."""
    folder = qualify_path(ranges.sparkSession, folder)
    parts = sorted(
        map(
            tuple,
            ranges.sparkSession.read.schema(_MANIFEST_SCHEMA)
            .parquet(f"{folder}/manifest")
            .collect(),
        )
    )

    def find_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @lru_cache(maxsize=4)
        def read_block_index(part: str) -> list[list[str]]:
            with closing(RangeReader(folder)) as reader:
                return [
                    line.split(" ")
                    for line in _decode_lines(reader.read(f"{part}.idx"))
                ]

        for batch in batches:
            lookups = [
                {
                    "part": part,
                    "offset": int(offset),
                    "length": int(length),
                    "low": low,
                    "high": high,
                }
                for low, high in zip(*batch.to_pydict().values())
                for _, _, part in _find_overlapping_spans(parts, low, high)
                for _, _, offset, length in _find_overlapping_spans(
                    read_block_index(part), low, high
                )
            ]
            if lookups:
                yield pa.RecordBatch.from_pylist(lookups)

    def search_block(lookups: pa.RecordBatch) -> Iterable:
        (block,) = lookups.slice(0, 1).to_pylist()
        with closing(RangeReader(folder)) as reader:
            lines = _decode_lines(
                gzip.decompress(
                    reader.read(
                        f"{block['part']}.cdxj.gz", block["offset"], block["length"]
                    )
                )
            )
        keys = [_parse_line_key(line) for line in lines]
        matched_indices = set()
        for low, high in zip(lookups["low"].to_pylist(), lookups["high"].to_pylist()):
            matched_indices.update(
                range(bisect_left(keys, low), bisect_right(keys, high))
            )
        return [[lines[i].split(" ", 2)[2] for i in sorted(matched_indices)]]

    blocks = map_batches(
        ranges,
        find_blocks,
        "part string, offset bigint, length bigint, low string, high string",
    )
    matches = map_groups(
        blocks.withColumn("block", F.xxhash64("part", "offset")),
        "block",
        search_block,
        "fields string",
    )
    return matches.select(F.inline(F.array(F.from_json("fields", CAPTURE_SCHEMA))))


def _find_overlapping_spans(spans: list, low: str, high: str) -> list:
    """Return the spans overlapping ``[low, high]``. Expects sorted ``(first_key, last_key, ...)`` entries."""
    return spans[
        bisect_left(spans, low, key=itemgetter(1)) : bisect_right(
            spans, high, key=itemgetter(0)
        )
    ]


def _parse_line_key(line: str) -> str:
    return line.partition(" ")[0]


def _decode_lines(data: bytes) -> list[str]:
    return data.decode().split("\n")[:-1]
