"""Pipeline run reports, registered in the catalog for SQL access."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.audits.runs import run_summaries
from barlake.functions.dates import explode_dates, utc_now
from barlake.operators.landings import BAR_KEY, count_rows_per_date
from barlake.operators.quality import currently_rejected
from barlake.plans.ingest import validate
from barlake.session import run_concurrently
from barlake.sources.catalog import publish_layer
from barlake.sources.lake import Lake
from barlake.sources.scratch import materialize


def publish_reports(lake: Lake) -> None:
    """Register the current reports in the catalog, including empty ones.

    Publishes ``failed_symbols``, ``issues``, ``file_issues``, ``quarantine``, ``run_history`` (the summary of
    every run) and ``run_summaries`` (the latest summary per date).
    """
    layers = {
        "failed_symbols": lake.failed_symbols,
        "issues": lake.issues,
        "file_issues": lake.file_issues,
        "quarantine": lake.quarantine,
        "run_history": lake.summaries,
    }
    for name, layer in layers.items():
        publish_layer(lake.database, name, layer)
    lake.spark.sql(
        f"CREATE OR REPLACE VIEW {lake.database.qualified('run_summaries')} AS SELECT last.* FROM ("
        f"SELECT max_by(struct({', '.join(lake.summaries.schema.names)}), reported_at) AS last "
        f"FROM {lake.database.qualified('run_history')} GROUP BY run_date)"
    )


def backfill_reports(
    lake: Lake, raw_df: DataFrame, watchlist_df: DataFrame, job_runs_df: DataFrame
) -> None:
    """Recompute, overwrite and publish the reports for every date that has a run or bars."""
    summaries_df = materialize(run_summaries(raw_df, watchlist_df, job_runs_df))
    timestamped_df = summaries_df.withColumns(
        {"run_id": F.lit(None), "loaded": F.lit(None), "reported_at": utc_now()}
    )
    dates = list(count_rows_per_date(summaries_df, "run_date"))
    expected_keys_df = watchlist_df.select(
        "symbol", explode_dates(dates).alias("run_date")
    )
    missing_keys_df = expected_keys_df.join(
        raw_df.select(*BAR_KEY).distinct(), BAR_KEY, "left_anti"
    )
    run_concurrently(
        lake.spark,
        lambda: lake.summaries.replace_dates(timestamped_df, dates),
        lambda: lake.failed_symbols.replace_dates(missing_keys_df, dates),
        lambda: validate(lake, raw_df, dates),
        lambda: lake.quarantine.replace_dates(currently_rejected(raw_df), dates),
    )
    publish_reports(lake)


def read_findings(lake: Lake) -> DataFrame:
    """Read each date's published ``status`` and the symbols that failed, have issues or are quarantined.

    A date with no such symbols has a single row with a null symbol.
    """

    def read_report(name: str) -> DataFrame:
        return lake.spark.table(lake.database.qualified(name))

    findings_df = (
        read_report("failed_symbols")
        .selectExpr(*BAR_KEY, "true AS failed")
        .unionByName(
            read_report("issues").select(*BAR_KEY, "rule"), allowMissingColumns=True
        )
        .unionByName(
            read_report("quarantine").select(*BAR_KEY, "reasons"),
            allowMissingColumns=True,
        )
    )
    symbol_findings_df = findings_df.groupBy(*BAR_KEY).agg(
        F.expr("count(failed) > 0 AS is_failed"),
        F.expr("nullif(array_join(sort_array(collect_set(rule)), ','), '') AS issues"),
        F.expr("max(reasons) AS quarantine_reasons"),
    )
    joined_df = (
        read_report("run_summaries")
        .select("run_date", "status")
        .join(symbol_findings_df, "run_date", "left")
    )
    return joined_df.select(
        "run_date", "symbol", "status", "is_failed", "issues", "quarantine_reasons"
    )
