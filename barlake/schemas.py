"""Explicit schemas for all input tables and stored layers. Schemas are never inferred from files."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
DOUBLE = DoubleType()
LONG = LongType()
BOOLEAN = BooleanType()
SUM_DECIMAL = DecimalType(38, 12)


def _schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases`` followed by ``columns``; a repeated name overrides the type."""
    inherited = {field.name: field.dataType for base in bases for field in base}
    return StructType(
        [
            StructField(name, data_type)
            for name, data_type in (inherited | columns).items()
        ]
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` by name, in schema order, and cast each to its declared type."""
    return df.selectExpr(
        *(
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        )
    )


QUOTE = _schema(open=DOUBLE, high=DOUBLE, low=DOUBLE, close=DOUBLE, volume=LONG)
_LANDING_KEY = _schema(symbol=STRING, run_date=DATE)
_BAR_KEY = _schema(symbol=STRING, trade_date=DATE)
_DAILY_FEATURES = _schema(
    daily_return=DOUBLE,
    vwap=DOUBLE,
    dollar_volume=DOUBLE,
    intraday_range_pct=DOUBLE,
    gap_pct=DOUBLE,
    is_green=BOOLEAN,
)

# Input tables.
RAW_BARS = _schema(
    _LANDING_KEY, _schema(bar_ts=TIMESTAMP), QUOTE, ingested_at=STRING, source=STRING
)
VENDOR_FILES = _schema(
    file_id=LONG,
    ticker=STRING,
    run_date=DATE,
    fetched_at=TIMESTAMP,
    source=STRING,
    body=STRING,
)
SYMBOL_METADATA = _schema(symbol=STRING, sector=STRING, market_cap_bucket=STRING)
WATCHLISTS = _schema(list_id=LONG, list_name=STRING, symbols=STRING)
CORPORATE_ACTIONS = _schema(
    action_id=LONG,
    symbol=STRING,
    ex_date=DATE,
    kind=STRING,
    price_factor=DOUBLE,
    new_symbol=STRING,
)
MARKET_HOLIDAYS = _schema(holiday_date=DATE, holiday_name=STRING)
JOB_RUNS = _schema(
    run_id=STRING,
    run_date=DATE,
    run_type=STRING,
    started_at=TIMESTAMP,
    ended_at=TIMESTAMP,
    outcome=STRING,
)

# Layers.
RAW_LAYER = _schema(RAW_BARS, file_id=LONG)
IMPORTED_BARS = _schema(RAW_BARS, line_no=LONG)
QUARANTINE = _schema(RAW_BARS, reasons=STRING)
PROCESSED = _schema(
    _BAR_KEY,
    QUOTE,
    _schema(prev_close=DOUBLE),
    _DAILY_FEATURES,
    ingested_at=STRING,
    processed_at=TIMESTAMP,
)
WAREHOUSE = _schema(PROCESSED, ingested_at=TIMESTAMP, run_id=STRING)

# Marts.
ROLLING_INPUT = _schema(
    _BAR_KEY,
    _schema(
        open_price=DOUBLE,
        high_price=DOUBLE,
        low_price=DOUBLE,
        close_price=DOUBLE,
        volume=LONG,
    ),
    _DAILY_FEATURES,
)
ROLLING_MART = _schema(
    ROLLING_INPUT,
    return_5d_avg=DOUBLE,
    return_20d_avg=DOUBLE,
    vol_10d=DOUBLE,
    vol_20d=DOUBLE,
    avg_volume_20d=DOUBLE,
    volume_ratio_20d=DOUBLE,
    roc_5d=DOUBLE,
    roc_20d=DOUBLE,
    drawdown_from_20d_high=DOUBLE,
    sharpe_20d=DOUBLE,
    vol_regime=STRING,
    trend_label=STRING,
)
SECTOR_DAYS = _schema(
    trade_date=DATE,
    sector=STRING,
    num_stocks=LONG,
    sector_return=DOUBLE,
    sector_vol=DOUBLE,
    sector_dollar_volume=DOUBLE,
    gainers=LONG,
    losers=LONG,
    best_stock_return=DOUBLE,
    worst_stock_return=DOUBLE,
)
SECTOR_MART = _schema(
    SECTOR_DAYS, sector_return_5d_avg=DOUBLE, breadth_pct=DOUBLE, daily_rank=LONG
)

# Job reports.
FAILED_SYMBOLS = _schema(run_date=DATE, symbol=STRING)
ISSUES = _schema(run_date=DATE, symbol=STRING, rule=STRING, n=LONG)
RUN_SUMMARIES = _schema(
    run_date=DATE,
    run_id=STRING,
    status=STRING,
    ingested=LONG,
    failed=LONG,
    dq_issues=LONG,
    quarantined=LONG,
    written=LONG,
    loaded=LONG,
    reported_at=TIMESTAMP,
)

# Streaming job tables.
SEEN_LANDINGS = _schema(
    _LANDING_KEY,
    source=STRING,
    landed_at=TIMESTAMP,
    has_null=BOOLEAN,
    high_below_low=BOOLEAN,
    non_positive=BOOLEAN,
    batch_id=LONG,
)
LOGGED_LANDINGS = _schema(RAW_BARS, batch_id=LONG)
ROLLING_VERSIONS = _schema(ROLLING_MART, batch_id=LONG)
SECTOR_TURNOVER = _schema(
    trade_date=DATE, sector=STRING, n_symbols=LONG, n_green=LONG, turnover=SUM_DECIMAL
)
QUALITY_WINDOWS = _schema(
    source=STRING,
    window_start=TIMESTAMP,
    n_rows=LONG,
    n_null=LONG,
    n_high_below_low=LONG,
    n_non_positive=LONG,
    n_late=LONG,
)
LANDING_SESSIONS = _schema(
    source=STRING,
    session_start=TIMESTAMP,
    session_end=TIMESTAMP,
    n_rows=LONG,
    oldest_run_date=DATE,
    newest_run_date=DATE,
)
