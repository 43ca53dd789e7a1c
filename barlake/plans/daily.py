"""Daily pipeline from vendor files to tested marts. Writes a run summary regardless of outcome."""

import logging
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.errors import NothingLandedError
from barlake.functions.dates import utc_now, with_prior_days
from barlake.operators.calendar import is_trading_day
from barlake.plans.ingest import ingest, require_no_issues, validate
from barlake.plans.load import load_dates
from barlake.plans.marts import rebuild_models, refresh_models, run_data_tests
from barlake.plans.transform import require_clean_rows, transform
from barlake.sources.lake import Lake

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DailyInputs:
    """External inputs to a daily run."""

    vendor_files: DataFrame
    watched: DataFrame
    symbol_sheet: DataFrame
    holidays: DataFrame


@dataclass
class RunSummary:
    """Status and counts for a run. ``status`` is ``ok``, ``skipped`` or ``<step>_failed``."""

    run_date: date
    run_id: str
    status: str = "skipped"
    ingested: int = 0
    failed: int = 0
    dq_issues: int = 0
    quarantined: int = 0
    written: int = 0
    loaded: int = 0


def run_day(
    lake: Lake,
    inputs: DailyInputs,
    run_date: date,
    run_id: str,
    *,
    closed_days: bool = False,
    strict: bool = False,
    incremental: bool = False,
) -> RunSummary:
    """Ingest, validate, transform and load one date, then update and test the marts.

    Each step overwrites the output of earlier runs for the date, so a failed run is safe to retry.
    The summary is appended to ``Lake.summaries`` even when a step raises.

    ``closed_days`` runs on weekends and holidays too, ``strict`` makes validation issues fatal, and
    ``incremental`` refreshes the marts instead of rebuilding them from the whole warehouse.
    """
    summary = RunSummary(run_date, run_id)
    step = "calendar"
    try:
        if not (closed_days or is_trading_day(inputs.holidays, run_date)):
            return summary

        step = "ingest"
        ingest_result = ingest(lake, inputs.vendor_files, inputs.watched, [run_date])
        summary.ingested, summary.failed = (
            ingest_result.landed.get(run_date, 0),
            ingest_result.failed_symbols,
        )
        if ingest_result.failed_dates:
            raise NothingLandedError(f"No watched symbol was delivered for {run_date}")

        step = "validate"
        raw_df = lake.raw.read(with_prior_days([run_date]))
        summary.dq_issues = validate(lake, raw_df, [run_date])
        if strict:
            require_no_issues(lake, summary.dq_issues)

        step = "transform"
        transform_result = transform(raw_df, lake.processed, [run_date])
        summary.quarantined, summary.written = (
            transform_result.quarantined.rows,
            transform_result.processed.rows,
        )
        require_clean_rows(transform_result, run_date)

        step = "load"
        load_result = load_dates(lake, [run_date], run_id)
        load_result.require_all_dates()
        summary.loaded = load_result.rows[run_date]

        step = "marts"
        if incremental:
            refresh_models(lake, inputs.symbol_sheet)
        else:
            rebuild_models(lake, inputs.symbol_sheet)

        step = "tests"
        run_data_tests(lake)
        summary.status = "ok"
        return summary
    except BaseException:
        summary.status = f"{step}_failed"
        raise
    finally:
        _publish(lake, summary)


def _publish(lake: Lake, summary: RunSummary) -> None:
    log.info("%s", summary)
    columns = {name: F.lit(value) for name, value in asdict(summary).items()}
    lake.summaries.append(
        lake.spark.range(1, numPartitions=1).withColumns(
            {**columns, "reported_at": utc_now()}
        )
    )
