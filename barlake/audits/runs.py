"""Daily run audits: run summaries, input readiness and late-arriving data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions.bars import is_clean, landing_time
from barlake.functions.windows import lag_by_symbol
from barlake.operators.landings import current_histories
from barlake.operators.quality import issue_counts


def run_summaries(
    landings: DataFrame, watched_symbols: DataFrame, job_runs: DataFrame
) -> DataFrame:
    """Count ingested and failed symbols, issues, and quarantined and written rows per date with a run or bars.

    Counts come from the raw layer rather than run output, so dates with failed runs are summarised too.
    """
    violation_count = sum(
        (count > 0).cast("bigint") for count in issue_counts().values()
    )
    counts = (
        current_histories(landings)
        .join(
            watched_symbols.selectExpr("symbol", "true AS is_watched"), "symbol", "left"
        )
        .groupBy("run_date")
        .agg(
            F.expr("count(*) AS ingested"),
            F.expr("count(is_watched) AS delivered"),
            F.sum(violation_count).alias("dq_issues"),
            F.count_if(is_clean()).alias("written"),
        )
    )
    return (
        counts.join(job_runs.select("run_date").distinct(), "run_date", "full")
        .fillna(0)
        .withColumn("expected", watched_symbols.selectExpr("count(*)").scalar())
        .selectExpr(
            "run_date",
            "ingested",
            "expected - delivered AS failed",
            "dq_issues",
            "ingested - written AS quarantined",
            "written",
            "CASE WHEN ingested = 0 THEN 'ingest_failed' WHEN written = 0 THEN 'transform_failed'"
            " ELSE 'ok' END AS status",
        )
    )


def check_run_readiness(landings: DataFrame, job_runs: DataFrame) -> DataFrame:
    """Check per scheduled date whether the transform has both days of raw input and would pass its quality gates."""
    daily_counts = (
        current_histories(landings)
        .withColumns(
            {
                "trade_date": F.col("run_date"),
                "clean_on": F.when(is_clean(), F.col("run_date")),
            }
        )
        .withColumn("clean_before", lag_by_symbol("clean_on"))
        .groupBy("run_date")
        .agg(
            F.expr("count(*) AS own_rows"),
            F.expr("count(clean_on) AS clean_rows"),
            F.expr("count_if(clean_before = clean_on - 1) AS linked_rows"),
        )
    )
    # Also emit each date's row count as ``prior_rows`` for the next day, which may have no rows of its own.
    stacked_counts = daily_counts.selectExpr(
        "stack(2, run_date, own_rows, 0L, clean_rows, linked_rows, run_date + 1, 0L, own_rows, 0L, 0L)"
        " AS (run_date, own_rows, prior_rows, clean_rows, linked_rows)"
    )
    totals = stacked_counts.groupBy("run_date").agg(
        *(F.sum(name).alias(name) for name in stacked_counts.columns[1:])
    )
    readiness = F.expr(
        "CASE WHEN own_rows + prior_rows = 0 THEN 'no_input' WHEN clean_rows = 0 THEN 'empty_output'"
        " WHEN prior_rows = 0 THEN 'no_prior_day' ELSE 'ready' END"
    )
    scheduled_dates = job_runs.select("run_date").distinct()
    return (
        scheduled_dates.join(totals, "run_date", "left")
        .fillna(0)
        .withColumn("verdict", readiness)
    )


def audit_runs_as_of(landings: DataFrame, job_runs: DataFrame) -> DataFrame:
    """Count the symbols available at each run's cutoff, those that arrived later, and those with a restated close."""
    runs = job_runs.selectExpr(
        "run_id", "run_date", "coalesce(ended_at, started_at) AS cutoff"
    )
    per_symbol = (
        landings.withColumn("landed_at", landing_time())
        .join(runs.select("run_date", "cutoff").distinct(), "run_date")
        .groupBy("run_date", "cutoff", "symbol")
        .agg(
            F.expr("bool_or(landed_at <= cutoff) AS seen"),
            F.expr(
                "max_by(close, IF(landed_at <= cutoff, landed_at, NULL)) AS seen_close"
            ),
            F.expr("max_by(close, landed_at) AS final_close"),
        )
    )
    counts = per_symbol.groupBy("run_date", "cutoff").agg(
        F.expr("count_if(seen) AS n_seen"),
        F.expr("count_if(NOT seen) AS n_arrived_later"),
        F.expr(
            "count_if(seen AND seen_close IS DISTINCT FROM final_close) AS n_restated"
        ),
    )
    run_counts = runs.join(counts, ["run_date", "cutoff"], "left").fillna(0)
    return run_counts.select(
        "run_id", "run_date", "n_seen", "n_arrived_later", "n_restated"
    )
