"""Default reference data the CLI uses when the data directory lacks holidays, watchlists or symbol metadata."""

from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from barlake.schemas import MARKET_HOLIDAYS, SYMBOL_METADATA, WATCHLISTS

# Indian equity market holidays, 2024 to 2026.
EXCHANGE_HOLIDAYS = """
    2024-01-22 2024-01-26 2024-03-08 2024-03-25 2024-03-29 2024-04-11 2024-04-14 2024-04-17 2024-04-21 2024-05-01
    2024-05-23 2024-06-17 2024-07-17 2024-08-15 2024-10-02 2024-10-13 2024-11-01 2024-11-15 2024-11-20 2024-12-25
    2025-01-26 2025-02-26 2025-03-14 2025-03-31 2025-04-10 2025-04-14 2025-04-18 2025-05-01 2025-08-15 2025-08-27
    2025-10-02 2025-10-20 2025-10-21 2025-11-05 2025-12-25
    2026-01-26 2026-03-20 2026-04-02 2026-04-06 2026-04-14 2026-05-01 2026-08-15 2026-10-02 2026-10-19 2026-11-04
    2026-12-25
""".split()

# Ten Indian large-cap stocks.
DEFAULT_SYMBOLS = (
    "RELIANCE,TCS,INFY,HDFCBANK,ICICIBANK,SBIN,BAJFINANCE,LT,HINDUNILVR,KOTAKBANK"
)

# Thirty Indian large-cap stocks, by sector.
LARGE_CAPS = {
    "Auto": ["MARUTI", "TATAMOTORS"],
    "Banking": ["AXISBANK", "HDFCBANK", "ICICIBANK", "KOTAKBANK", "SBIN"],
    "Cement": ["ULTRACEMCO"],
    "Conglomerate": ["ADANIENT"],
    "Consumer": ["ASIANPAINT", "TITAN"],
    "Energy": ["COALINDIA", "ONGC", "RELIANCE"],
    "FMCG": ["HINDUNILVR", "ITC", "NESTLEIND"],
    "Infrastructure": ["LT"],
    "IT": ["HCLTECH", "INFY", "TCS", "TECHM", "WIPRO"],
    "Metals": ["JSWSTEEL"],
    "NBFC": ["BAJAJFINSV", "BAJFINANCE"],
    "Pharma": ["SUNPHARMA"],
    "Power": ["NTPC", "POWERGRID"],
    "Telecom": ["BHARTIARTL"],
}


def exchange_holidays(spark: SparkSession) -> DataFrame:
    rows = [
        {"holiday_date": date.fromisoformat(day), "holiday_name": None}
        for day in EXCHANGE_HOLIDAYS
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows), MARKET_HOLIDAYS)


def single_watchlist(spark: SparkSession, symbols: str = DEFAULT_SYMBOLS) -> DataFrame:
    """Create a single-row watchlist DataFrame from comma-separated symbols."""
    return spark.createDataFrame(
        pa.table({"list_id": [1], "list_name": ["default"], "symbols": [symbols]}),
        WATCHLISTS,
    )


def large_cap_metadata(spark: SparkSession) -> DataFrame:
    rows = [
        (symbol, sector, "large_cap")
        for sector, symbols in LARGE_CAPS.items()
        for symbol in symbols
    ]
    return spark.createDataFrame(rows, SYMBOL_METADATA)
