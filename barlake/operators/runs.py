"""Deduplicate the scheduler's run log, which may contain multiple runs per date."""

from pyspark.sql import DataFrame

from barlake.operators.landings import latest_per_key


def last_runs(job_runs_df: DataFrame) -> DataFrame:
    """Return the most recently started run for each date, regardless of outcome."""
    return latest_per_key(job_runs_df, ["run_date"], ["started_at", "run_id"])


def finished_runs(job_runs_df: DataFrame) -> DataFrame:
    """Return each date's latest run if it succeeded. A failed or interrupted rerun makes its date incomplete."""
    return last_runs(job_runs_df).where("outcome = 'success'")
