"""Staging layer for both marts: the warehouse's traded bars, with columns cast and renamed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.operators.features import processed_bars
from barlake.schemas import WAREHOUSE

_COLUMN_RENAMES = {name: f"{name}_price" for name in ("open", "high", "low", "close")}

# SQL fragments, shared by the DataFrame operator and the catalog view.
_COLUMNS = [
    f"CAST({field.name} AS {field.dataType.simpleString()}) AS {_COLUMN_RENAMES.get(field.name, field.name)}"
    for field in WAREHOUSE
]
_FILTER_CONDITION = (
    "close > 0 AND volume > 0 AND high >= low AND trade_date IS NOT NULL"
)


def stage_warehouse(warehouse_df: DataFrame) -> DataFrame:
    """Return the staged rows of a warehouse table. ``prev_close`` may come from a bar that is filtered out."""
    return warehouse_df.where(_FILTER_CONDITION).selectExpr(*_COLUMNS)


def staging_view_sql(warehouse_table: str) -> str:
    """Return the SQL equivalent of ``stage_warehouse``, for use as a view definition."""
    return (
        f"SELECT {', '.join(_COLUMNS)} FROM {warehouse_table} WHERE {_FILTER_CONDITION}"
    )


def stage_processed(processed_df: DataFrame) -> DataFrame:
    """Apply ``stage_warehouse`` to processed bars that have not been loaded, using a null ``run_id``."""
    return stage_warehouse(processed_df.withColumn("run_id", F.lit(None)))


def staged_bars(raw_df: DataFrame, *, across_gaps: bool = False) -> DataFrame:
    """Compute staged bars directly from raw records, without persisting the intermediate layers."""
    return stage_processed(processed_bars(raw_df, across_gaps=across_gaps))
