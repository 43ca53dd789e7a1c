"""Join helpers for nullable or skewed keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.sources.scratch import (
    can_broadcast,
    materialize_with_count,
    with_join_hint,
)

# A key with more than MAX_ROWS_PER_KEY rows is hot. The top MAX_HOT_KEYS are joined separately,
# so no remaining hot key holds more than 1 / MAX_HOT_KEYS of the rows.
MAX_ROWS_PER_KEY = 100_000
MAX_HOT_KEYS = 10_000


def join_null_safe(
    left: DataFrame, right: DataFrame, key: list[str], how: str = "inner"
) -> DataFrame:
    """Join on ``key`` using null-safe equality, keeping the left side's key columns."""
    aliases = {name: f"_right_{name}" for name in key}
    condition = F.expr(
        " AND ".join(f"`{name}` <=> `{alias}`" for name, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def find_hot_keys(rows: DataFrame, key: list[str], max_rows: int) -> DataFrame | None:
    """Return the keys with more than ``max_rows`` rows and their ``count``, with a join hint; ``None`` if none."""
    hot_keys, n_keys = materialize_with_count(
        rows.groupBy(*key).count().where(f"count > {max_rows}")
    )
    return with_join_hint(hot_keys, n_keys) if n_keys else None


def join_lookup(
    rows: DataFrame,
    table: DataFrame,
    key: list[str],
    how: str = "inner",
    counted_in: str | None = None,
) -> DataFrame:
    """Broadcast-join a narrow lookup ``table`` if its row count is small; otherwise join as in ``join_skewed``.

    ``counted_in`` names a column of ``table`` with each key's row count in ``rows``, which avoids recounting.
    """
    table, n_entries = materialize_with_count(table)
    hinted_table = with_join_hint(table, n_entries)
    if can_broadcast(n_entries):
        return rows.join(hinted_table, key, how)
    if counted_in is None:
        return join_skewed(rows, hinted_table, key, how)
    return _join_hot_keys_separately(
        rows,
        hinted_table,
        table.select(*key, F.col(counted_in).alias("count")),
        MAX_ROWS_PER_KEY,
        how,
    )


def join_skewed(
    rows: DataFrame, table: DataFrame, key: list[str], how: str = "inner"
) -> DataFrame:
    """Join arbitrarily skewed ``rows`` to a ``table`` with few entries per key, using an inner or any left join.

    Rows with a hot key, which may be null, are not shuffled: the matching table entries are broadcast instead.
    """
    return _join_hot_keys_separately(
        rows, table, rows.groupBy(*key).count(), MAX_ROWS_PER_KEY, how
    )


def exclude_keys(
    rows: DataFrame, keys: DataFrame, n_keys: int, max_rows: int
) -> DataFrame:
    """Anti-join ``rows`` against ``keys``, which holds ``n_keys`` distinct keys.

    A small key set is broadcast to filter the scan. A large one requires a shuffle, which keys with more than
    ``max_rows`` rows bypass: each is looked up once, and its rows are filtered in their input partitions.
    """
    hinted_keys = with_join_hint(keys, n_keys)
    if can_broadcast(n_keys):
        return rows.join(hinted_keys, keys.columns, "left_anti")
    return _join_hot_keys_separately(
        rows, hinted_keys, rows.groupBy(*keys.columns).count(), max_rows, "left_anti"
    )


def _join_hot_keys_separately(
    rows: DataFrame, table: DataFrame, key_counts: DataFrame, max_rows: int, how: str
) -> DataFrame:
    key = key_counts.drop("count").columns
    top_keys = (
        key_counts.where(F.col("count") > max_rows)
        .orderBy(F.desc("count"))
        .limit(MAX_HOT_KEYS)
    )
    hot_keys, n_hot_keys = materialize_with_count(top_keys.drop("count"))
    if not n_hot_keys:
        return rows.join(table, key, how)
    non_hot_joined = join_null_safe(rows, F.broadcast(hot_keys), key, "left_anti").join(
        table, key, how
    )
    hot_rows, hot_entries = (
        join_null_safe(side, F.broadcast(hot_keys), key, "left_semi")
        for side in (rows, table)
    )
    return non_hot_joined.unionByName(hot_rows.join(F.broadcast(hot_entries), key, how))


def join_salted(rows: DataFrame, uses: DataFrame, key: str, max_uses: int) -> DataFrame:
    """Perform a salted inner join on ``key``, where ``uses`` may be skewed and ``rows`` has few rows per key.

    Each hot key in ``uses`` is split into salt buckets of about ``max_uses`` rows, and the matching ``rows`` are
    replicated to every bucket. Spark's built-in skew handling would miss this, as the skew is in the join output.
    """
    hot_keys = find_hot_keys(uses, [key], max_uses)
    if hot_keys is None:
        return rows.join(uses, key)
    n_salts = f"coalesce(ceil(count / {max_uses}), 1)"
    replicated = rows.join(hot_keys, key, "left").withColumn(
        "_salt", F.expr(f"explode(sequence(0, {n_salts} - 1))")
    )
    salted = uses.join(hot_keys, key, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(*uses.columns), F.expr(n_salts))
    )
    return (
        replicated.drop("count")
        .join(salted.drop("count"), [key, "_salt"])
        .drop("_salt")
    )
