"""Test data builders and assertion helpers."""

from datetime import date, datetime, time
from itertools import takewhile
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from barlake.queries.shared_sql import WITH_LAYERS
from barlake.sources.tables import TABLE_SCHEMAS

CSV_HEADER = "Date,Open,High,Low,Close,Volume"
MON, TUE, WED, THU, FRI, SAT, SUN, NEXT_MON = (
    date(2025, 3, day) for day in range(3, 11)
)


def make_raw_bar(symbol, day, close=100.0, at="13:35:00", **overrides):
    """Build a valid raw bar and apply ``overrides``. ``at`` is the ingestion time on ``day`` or a full timestamp."""
    price = close or 100.0
    row = {
        "symbol": symbol,
        "run_date": day,
        "bar_ts": datetime.combine(day, time()),
        "open": price,
        "high": price + 1,
        "low": price - 1,
        "close": close,
        "volume": 1000,
        "ingested_at": at if "T" in at else f"{day}T{at}",
        "source": "feed",
    }
    return row | overrides


def make_vendor_file(file_id, symbol, day, close="100", at="13:35:00", **overrides):
    row = {
        "file_id": file_id,
        "ticker": f"{symbol}.NS",
        "run_date": day,
        "fetched_at": datetime.fromisoformat(f"{day}T{at}"),
        "source": "feed",
        "body": f"{CSV_HEADER}\n{day},100,200,50,{close},1000\n",
    }
    return row | overrides


def make_job_run(run_id, day, outcome="success", at="13:30:00"):
    started_at = datetime.fromisoformat(f"{day}T{at}")
    ended_at = started_at.replace(minute=59) if outcome else None
    return dict(
        zip(
            TABLE_SCHEMAS["job_runs"].names,
            (run_id, day, "scheduled", started_at, ended_at, outcome),
        )
    )


def make_arrow_table(table_name, rows):
    """Build an Arrow input table from dictionaries, or from tuples in column order."""
    schema = TABLE_SCHEMAS[table_name]
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_dataframe(spark, table_name, rows):
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def landings(spark, *rows):
    return make_dataframe(spark, "raw_bars", rows)


def bars_from_returns(spark, returns):
    """Build traded bars for symbols S0000, S0001, ... from a returns matrix with one row per symbol."""
    closes = 100 * np.cumprod(1 + np.insert(returns, 0, 0, axis=1), axis=1)
    n_symbols, n_days = closes.shape
    columns = {
        "symbol": np.repeat([f"S{i:04}" for i in range(n_symbols)], n_days),
        "trade_date": np.tile(
            np.datetime64("2024-01-01") + np.arange(n_days), n_symbols
        ),
        "close": closes.ravel(),
    }
    return spark.createDataFrame(pa.table(columns))


def write_tables(data_dir, **rows):
    for table_name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, rows.get(table_name, [])),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def run_sql(data_dir, query):
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return connection.sql(query).to_arrow_table()


def query_reference_layers(data_dir, query):
    """Query the reference layer CTEs in DuckDB, independently of Spark, and return a pandas DataFrame."""
    return run_sql(data_dir, f"{WITH_LAYERS} {query}").to_pandas()


def to_pandas(rows):
    return rows.toArrow().to_pandas()


def unit_return_vectors(data_dir):
    """Return a mean-centred unit vector for each symbol with a non-constant series of at least 60 returns."""
    returns = query_reference_layers(data_dir, "FROM bar_returns").pivot(
        index="symbol", columns="trade_date", values="bar_return"
    )
    returns = returns[(returns.count(axis=1) >= 60) & (returns.nunique(axis=1) > 1)]
    vectors = returns.sub(returns.mean(axis=1), axis=0).fillna(0)
    return vectors.div(np.linalg.norm(vectors, axis=1), axis=0)


def collect_sorted_rows(rows, *columns):
    """Collect the rows as sorted tuples, with nulls last."""
    tuples = [tuple(row) for row in rows.select(*columns or rows.columns).collect()]
    return sorted(tuples, key=lambda row: [(value is None, value) for value in row])


def assert_same_rows(actual, expected):
    """Assert that column names, types and rows match, ignoring row order. Floats are compared to nine digits."""
    actual, expected = (
        rows.toArrow() if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    non_float_columns = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]
    actual, expected = (
        rows.sort_by([(name, "ascending") for name in non_float_columns])
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for name in actual.column_names:
        if name in non_float_columns:
            actual_values, expected_values = (
                pd.array(rows[name].to_pylist(), object) for rows in (actual, expected)
            )
            np.testing.assert_array_equal(actual_values, expected_values, name)
        else:
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, atol=1e-11, err_msg=name
            )


def list_parquet_files(location):
    """Return the relative paths of Parquet files under ``location``. Each write generates new file names."""
    root = Path(urlparse(location).path)
    return {str(path.relative_to(root)) for path in root.rglob("*.parquet")}


def get_rewritten_partitions(files_before, files_after):
    return {path.split("/")[0] for path in files_before ^ files_after}


def count_shuffled_rows(spark, action):
    """Run ``action`` and return the total number of shuffle records written by its jobs."""
    spark_context = spark.sparkContext._jsc.sc()

    def iter_stage_shuffle_counts():
        spark_context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages_newest_first = (
            spark_context.statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .iterator()
        )
        while stages_newest_first.hasNext():
            stage = stages_newest_first.next()
            yield stage.stageId(), stage.shuffleWriteRecords()

    last_stage_id, _ = next(iter_stage_shuffle_counts(), (-1, 0))
    action()
    return sum(
        n_records
        for _, n_records in takewhile(
            lambda stage: stage[0] > last_stage_id, iter_stage_shuffle_counts()
        )
    )


def generate_raw_bars(spark, first_symbol_id, n_symbols, n_days=40):
    """Generate a single partition of valid raw bars, one per numbered symbol and calendar day from ``MON``."""
    base_df = spark.range(n_symbols * n_days, numPartitions=1).selectExpr(
        f"concat('S', {first_symbol_id} + id % {n_symbols}) AS symbol",
        f"DATE '{MON}' + int(id DIV {n_symbols}) AS run_date",
        "100D + hash(id) % 20 AS close",
    )
    return base_df.selectExpr(
        *("symbol", "run_date", "CAST(run_date AS TIMESTAMP_NTZ) AS bar_ts"),
        *("100D AS open", "130D AS high", "70D AS low", "close", "1000L AS volume"),
        *("concat(run_date, 'T13:35:00') AS ingested_at", "'feed' AS source"),
    )
