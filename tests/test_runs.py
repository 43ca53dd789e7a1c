"""Test end-to-end runs: the daily job, backfills, restarts and compaction."""

from dataclasses import replace
from datetime import date

import pytest
from barlake.operators.calendar import trading_days
from barlake.plans.compaction import compact
from barlake.plans.daily import DailyInputs, run_day
from barlake.sources.defaults import exchange_holidays, single_watchlist


def test_trading_days_exclude_built_in_holidays(spark):
    days = trading_days(exchange_holidays(spark), date(2025, 4, 17), date(2025, 4, 21))
    assert days == [date(2025, 4, 17), date(2025, 4, 21)]
