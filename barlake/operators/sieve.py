"""A bitmap filter that finds the stored rows a batch may affect, without shuffling them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.sources.scratch import MAX_BROADCAST_ROWS, materialize

# Number of hash buckets for symbols. Bounds the bitmap so it can be broadcast regardless of batch size.
SLOTS = MAX_BROADCAST_ROWS

# Number of 64-bit words per bucket, with one bit per day. Longer date ranges wrap around and share bits.
_WORDS = 8


class BarBitmapFilter:
    """Approximate filter matching every row within ``reach`` days of a ``symbol`` and ``run_date`` in ``keys_df``.

    Bucket and bit collisions produce false positives, which the caller must leave unchanged.
    """

    def __init__(self, keys_df: DataFrame, reach: int = 0):
        self._slot = F.expr(f"pmod(xxhash64(symbol), {SLOTS}) AS _slot")
        days_sql = ", ".join(
            f"unix_date(run_date) + {offset}" for offset in range(-reach, reach + 1)
        )
        word_exprs = (
            f"bit_or(IF({_word_index_expr('day')} = {word_index}, shiftleft(1L, day & 63), 0))"
            for word_index in range(_WORDS)
        )
        grouped_by_bucket = keys_df.select(
            self._slot, F.expr(f"explode(array({days_sql})) AS day")
        ).groupBy("_slot")
        self._bits = F.broadcast(
            materialize(
                grouped_by_bucket.agg(
                    F.expr(f"array({', '.join(word_exprs)}) AS _bits")
                )
            )
        )

    def near(self, rows: DataFrame, date_column: str) -> DataFrame:
        """Return the rows that match the filter, including false positives."""
        return self._with_bit(rows, date_column, 1)

    def far(self, rows: DataFrame, date_column: str) -> DataFrame:
        """Return the rows that do not match the filter."""
        return self._with_bit(rows, date_column, 0)

    def _with_bit(
        self, rows: DataFrame, date_column: str, expected_bit: int
    ) -> DataFrame:
        day = f"unix_date({date_column})"
        joined_df = rows.select("*", self._slot).join(self._bits, "_slot", "left")
        return joined_df.where(
            f"coalesce(bit_get(_bits[{_word_index_expr(day)}], {day} & 63), 0) = {expected_bit}"
        ).select(*rows.columns)


def _word_index_expr(day: str) -> str:
    return f"pmod(shiftright({day}, 6), {_WORDS})"
