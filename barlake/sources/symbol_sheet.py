"""Read and write the manually maintained symbol sheet as UTF-8 CSV with a header."""

from pyspark.sql import DataFrame, SparkSession

from barlake.schemas import SYMBOL_METADATA, conform_to_schema

# RFC 4180, as exported by spreadsheets: quotes are escaped by doubling and whitespace is significant.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read all cells verbatim as strings, with empty cells as null. A header that mismatches the schema is an error."""
    reader = spark.read.schema(SYMBOL_METADATA).options(**_CSV_OPTIONS)
    sheet_df = reader.csv(path, multiLine=True, enforceSchema=False)
    return sheet_df.selectExpr(
        *(f"nullif({name}, '') AS {name}" for name in SYMBOL_METADATA.names)
    )


def write_sheet(metadata_df: DataFrame, path: str) -> None:
    """Export the sheet to a new directory of CSV files that round-trip through ``read_sheet``."""
    conform_to_schema(metadata_df, SYMBOL_METADATA).write.options(**_CSV_OPTIONS).csv(
        path, quoteAll=True
    )
