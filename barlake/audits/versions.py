"""SCD Type 2 history of bars: every version with its validity interval."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.bars import landing_time
from barlake.operators.joins import find_hot_keys
from barlake.operators.landings import BAR_KEY, split_hot_symbols
from barlake.schemas import QUOTE
from barlake.sources.scratch import materialize

# A bar with more landings than this is treated as a hot key and is not sorted in a single task.
MAX_LANDINGS_PER_TASK = 100_000

_SLICE_KEY = [*BAR_KEY, "second"]


def bar_versions(
    landings: DataFrame, max_landings: int = MAX_LANDINGS_PER_TASK
) -> DataFrame:
    """Return one version per run of a bar's consecutive distinct landings with the same prices and volume."""
    quotes = landings.select(*BAR_KEY, *QUOTE.names, landing_time().alias("landed_at"))
    _, hot_rows = split_hot_symbols(quotes, max_landings)
    hot_keys = find_hot_keys(hot_rows, BAR_KEY, max_landings)
    if hot_keys is None:
        return _build_versions_by_bar(quotes)
    regular_versions = _build_versions_by_bar(
        quotes.join(hot_keys, BAR_KEY, "left_anti")
    )
    return regular_versions.unionByName(
        _build_versions_by_slice(quotes.join(hot_keys, BAR_KEY, "left_semi"))
    )


def _scan(distinct_quotes: DataFrame, key_cols: list[str]) -> DataFrame:
    """Number the landings per key (``place``) and flag those whose quote differs from the previous one (``changes``)."""
    key_window = Window.partitionBy(*key_cols).orderBy("landed_at")
    lag_cols = {f"{name}_before": F.lag(name).over(key_window) for name in QUOTE.names}
    is_unchanged = " AND ".join(f"{name} <=> {name}_before" for name in QUOTE.names)
    ranked = distinct_quotes.withColumns(
        {"place": F.row_number().over(key_window).cast("bigint"), **lag_cols}
    )
    return ranked.withColumn(
        "changes", F.expr(f"place > 1 AND NOT ({is_unchanged})")
    ).drop(*lag_cols)


def _build_versions_by_bar(quotes: DataFrame) -> DataFrame:
    """Build versions with a single shuffle and sort, shared by all steps including deduplication."""
    bar_window = Window.partitionBy(*BAR_KEY).orderBy("landed_at")
    full_window = bar_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    distinct_quotes = quotes.withColumn(
        "last", F.lag("landed_at").over(bar_window)
    ).where("landed_at IS DISTINCT FROM last")
    version_starts = (
        _scan(distinct_quotes, BAR_KEY)
        .withColumn("end", F.count("*").over(full_window) + 1)
        .where("place = 1 OR changes")
    )
    return version_starts.select(
        *BAR_KEY,
        F.row_number().over(bar_window).cast("bigint").alias("version_no"),
        "close",
        "volume",
        F.col("landed_at").alias("valid_from"),
        F.lead("landed_at").over(bar_window).alias("valid_to"),
        (F.coalesce(F.lead("place").over(bar_window), "end") - F.col("place")).alias(
            "n_landings"
        ),
    )


def _build_versions_by_slice(quotes: DataFrame) -> DataFrame:
    """Build the same rows as ``_build_versions_by_bar`` for bars with any number of landings.

    Landings are partitioned into one-second slices of at most a million distinct timestamps, and each slice is
    scanned independently. One summary row per slice then propagates the counts across slice boundaries.
    """
    slice_second = F.expr("CAST(landed_at - TIMESTAMP_NTZ '0001-01-01' AS BIGINT)")
    flagged_quotes = materialize(
        _scan(quotes.distinct().withColumn("second", slice_second), _SLICE_KEY)
    )
    slice_window = Window.partitionBy(*_SLICE_KEY).orderBy("landed_at")
    return (
        flagged_quotes.where("place = 1 OR changes")
        .withColumn(
            "next_in_slice", F.lead(F.struct("landed_at", "place")).over(slice_window)
        )
        .withColumn("changes_so_far", F.row_number().over(slice_window) - 1)
        .join(_link_slices(flagged_quotes), _SLICE_KEY)
        .where("changes OR opens_version")
        .selectExpr(
            *BAR_KEY,
            "versions_before + CAST(opens_version AS INT) + changes_so_far AS version_no",
            "close",
            "volume",
            "landed_at AS valid_from",
            "coalesce(next_in_slice.landed_at, next_start.landed_at) AS valid_to",
            "coalesce(next_in_slice.place, coalesce(next_start.place, end) - landings_before) - place AS n_landings",
        )
    )


def _link_slices(flagged_quotes: DataFrame) -> DataFrame:
    """Compute each slice's offsets and version boundaries relative to the other slices of its bar."""
    quote_structs = flagged_quotes.withColumn("quote", F.struct(*QUOTE.names))
    slice_stats = quote_structs.groupBy(*_SLICE_KEY).agg(
        F.expr("count(*) AS landings"),
        F.expr("count_if(changes) AS inner_changes"),
        F.expr("min(landed_at) AS first_landed"),
        F.expr("min_by(quote, place) AS first_quote"),
        F.expr("max_by(quote, place) AS last_quote"),
        F.expr("min(IF(changes, landed_at, NULL)) AS change_landed"),
        F.expr("min(IF(changes, place, NULL)) AS change_place"),
    )
    bar_window = Window.partitionBy(*BAR_KEY)
    preceding_window = bar_window.orderBy("second").rowsBetween(
        Window.unboundedPreceding, -1
    )
    following_window = bar_window.orderBy(F.desc("second")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    continues_version = F.col("first_quote").eqNullSafe(
        F.lag("last_quote").over(bar_window.orderBy("second"))
    )
    first_version_start = F.expr(
        "CASE WHEN opens_version THEN struct(first_landed AS landed_at, landings_before + 1 AS place)"
        " WHEN inner_changes > 0 THEN struct(change_landed AS landed_at, landings_before + change_place AS place)"
        " END"
    )
    version_count = F.expr("inner_changes + CAST(opens_version AS INT)")
    linked_slices = slice_stats.withColumns(
        {
            "opens_version": ~continues_version,
            "landings_before": F.zeroifnull(F.sum("landings").over(preceding_window)),
        }
    )
    return linked_slices.select(
        *_SLICE_KEY,
        "opens_version",
        "landings_before",
        F.zeroifnull(F.sum(version_count).over(preceding_window)).alias(
            "versions_before"
        ),
        F.min(first_version_start).over(following_window).alias("next_start"),
        (F.sum("landings").over(bar_window) + 1).alias("end"),
    )


def get_versions_as_of(versions: DataFrame, as_of: datetime) -> DataFrame:
    """Return the version of each bar that was valid at the UTC timestamp ``as_of``."""
    as_of_literal = f"TIMESTAMP_NTZ '{as_of.isoformat()}'"
    return versions.where(
        f"valid_from <= {as_of_literal} AND (valid_to IS NULL OR valid_to > {as_of_literal})"
    )
