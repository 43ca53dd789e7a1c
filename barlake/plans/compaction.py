"""Raw layer maintenance: write a compacted copy of the current bars and their version history."""

import logging

from pyspark.sql import DataFrame, Row

from barlake.audits.versions import bar_versions
from barlake.errors import DataQualityError
from barlake.functions.checksums import fingerprint
from barlake.operators.landings import current_rows
from barlake.schemas import RAW_BARS, conform_to_schema
from barlake.session import run_concurrently
from barlake.sources.lake import Lake

log = logging.getLogger(__name__)

VERSION_TABLE = "bar_versions"


def _compute_fingerprint(bars_df: DataFrame) -> Row:
    return bars_df.agg(fingerprint(RAW_BARS.names)).first()[0]


def compact(lake: Lake, raw_df: DataFrame) -> int:
    """Write the current rows of ``raw_df`` to ``Lake.compacted`` as a few large files per month.

    The input is not modified. The output is read back and must match the current rows in count and
    checksum. Returns the number of rows written.
    """
    current_df = current_rows(conform_to_schema(raw_df, RAW_BARS))
    _, expected = run_concurrently(
        lake.spark,
        lambda: lake.compacted.replace_all(current_df),
        lambda: _compute_fingerprint(current_df),
    )
    actual = _compute_fingerprint(lake.compacted.read())
    if actual != expected:
        raise DataQualityError(
            f"{lake.compacted.path} holds {actual}, but the current rows are {expected}"
        )
    log.info(
        "Compacted the raw layer to %d rows in %s", actual.rows, lake.compacted.path
    )
    return actual.rows


def write_bar_versions(lake: Lake, raw_df: DataFrame) -> DataFrame:
    """Overwrite and return the bar version table, which retains the history that compaction drops."""
    return lake.database.replace_table(VERSION_TABLE, bar_versions(raw_df))
