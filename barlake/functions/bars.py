"""Row-level validation rules and column expressions for price bars."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from barlake.schemas import QUOTE

TRADING_DAYS_PER_YEAR = 252

# Rejection conditions for raw bars. Their order determines the order of reasons in the quarantine table.
REJECTION_RULES = {
    "null_close": "close IS NULL",
    "null_volume": "volume IS NULL",
    "high_below_low": "high < low",
    "non_positive_close": "close <= 0",
    "unknown_range": "high IS NULL OR low IS NULL",
    "wrong_date": "bar_ts IS NULL OR CAST(bar_ts AS DATE) <> run_date",
}


def violates_rule(rule: str) -> Column:
    """Check whether a raw bar violates the named rule in ``REJECTION_RULES``. Comparisons with null yield null."""
    return F.expr(REJECTION_RULES[rule])


def is_clean() -> Column:
    """Check whether a raw bar passes all rules. Never null, since every compared column also has a null check."""
    return F.expr(f"NOT ({' OR '.join(REJECTION_RULES.values())})")


def is_tradable() -> Column:
    """Check whether a raw bar qualifies for staging: it passes all rules and has positive volume."""
    return is_clean() & F.expr("volume > 0")


def rejection_reasons() -> Column:
    """Return the comma-separated names of the rules a raw bar violates."""
    return F.concat_ws(
        ",", *(F.when(violates_rule(rule), rule) for rule in REJECTION_RULES)
    )


def null_quote_count() -> Column:
    """Count the nulls across a row's OHLCV columns."""
    return F.expr(" + ".join(f"CAST({name} IS NULL AS BIGINT)" for name in QUOTE.names))


def landing_time() -> Column:
    """Cast the ``ingested_at`` string column to a timestamp."""
    return F.expr("CAST(ingested_at AS TIMESTAMP_NTZ)")


def is_late() -> Column:
    """Check whether a bar was ingested after its ``run_date``."""
    return F.expr("CAST(ingested_at AS DATE) > run_date")


def percent_change(value: Column, base: Column) -> Column:
    """Return the percentage change from ``base`` to ``value``, or null if ``base`` is zero."""
    return F.try_divide(value - base, base) * 100


def annualise(daily_metric: Column) -> Column:
    """Annualise a daily volatility or Sharpe ratio."""
    return daily_metric * TRADING_DAYS_PER_YEAR**0.5
