"""Command-line interface with one subcommand per job, for a scheduler or ``spark-submit`` to call.

The exit status is 0 on success and 1 if a job fails a quality gate.
"""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barlake.errors import EmptyOutputError, GateError, NothingLandedError
from barlake.functions.dates import ONE_DAY
from barlake.models import regime_classifier
from barlake.operators.watchlists import watched
from barlake.plans import (
    backfill,
    compaction,
    daily,
    exchange,
    ingest,
    load,
    marts,
    reports,
    transform,
)
from barlake.queries import all_queries
from barlake.session import build_session
from barlake.sources import defaults
from barlake.sources.lake import Lake
from barlake.sources.symbol_sheet import read_sheet
from barlake.sources.tables import TABLE_SCHEMAS, Tables
from barlake.streaming.buckets import BUCKETS
from barlake.streaming.ingest import VendorLanding
from barlake.streaming.job import read_parquet_stream
from barlake.streaming.monitors import FeedSessionMonitor, FeedQualityMonitor
from barlake.streaming.tables import (
    RollingMetricsSnapshot,
    SectorTurnover,
    WarehouseUpsert,
)

log = logging.getLogger(__name__)

Handler = Callable[[SparkSession, Namespace], None]

_STREAMS = {
    "vendor-files": lambda spark, args: VendorLanding(
        spark, args.output, _get_watched_symbols(spark, args)
    ),
    "warehouse": lambda spark, args: WarehouseUpsert(
        Lake(spark, args.output, args.database)
    ),
    "rolling-snapshot": lambda spark, args: RollingMetricsSnapshot(
        spark, args.output, args.buckets
    ),
    "sector-turnover": lambda spark, args: SectorTurnover(
        spark, args.output, _load_symbol_metadata(spark, args), args.buckets
    ),
    "quality-windows": lambda spark, args: FeedQualityMonitor(spark, args.output),
    "landing-sessions": lambda spark, args: FeedSessionMonitor(spark, args.output),
}

_DATE_ARG_OPTIONS = {
    "type": date.fromisoformat,
    "required": True,
    "metavar": "YYYY-MM-DD",
}
_ARGUMENTS = {
    "--lake": {"required": True, "help": "root folder of the lake"},
    "--data": {"required": True, "help": "folder of the input tables"},
    "--input": {"required": True, "help": "folder to read"},
    "--output": {
        "required": True,
        "help": "folder to write; for the warehouse stream, the root of the lake",
    },
    "--date": _DATE_ARG_OPTIONS,
    "--start": _DATE_ARG_OPTIONS,
    "--end": _DATE_ARG_OPTIONS,
    "--run-id": {"default": "manual", "help": "stamped on the loaded rows"},
    "--symbols": {"help": "comma-separated symbols, instead of the watchlists table"},
    "--sheet": {"help": "symbol sheet as CSV, instead of the symbol_metadata table"},
    "--closed-days": {
        "action": "store_true",
        "help": "run on weekends and holidays too",
    },
    "--strict": {"action": "store_true", "help": "stop on any validation issue"},
    "--incremental": {
        "action": "store_true",
        "help": "refresh the marts instead of rebuilding them",
    },
    "--across-gaps": {
        "action": "store_true",
        "help": "measure returns from the previous bar, not the day before",
    },
    "--model": {"required": True, "help": "folder of the saved model"},
    "--cutoff": _DATE_ARG_OPTIONS,
    "--marts": {
        "action": "store_true",
        "help": "run the advisory tests of the marts too",
    },
    "--every": {
        "help": "trigger interval such as '1 minute'; without it, stop once caught up"
    },
    "--files-per-batch": {"type": int, "default": 1000},
    "--buckets": {
        "type": int,
        "default": BUCKETS,
        "help": "folders of a log by symbol; fixed at the first start",
    },
    "--only": {
        "type": date.fromisoformat,
        "metavar": "YYYY-MM-DD",
        "help": "this date instead of all",
    },
    "--compact": {
        "action": "store_true",
        "help": "merge the small files of the job's log before starting",
    },
    "--save": {
        "help": "write the whole result to this new Parquet folder instead of showing its start"
    },
    "--rows": {"type": int, "default": 20, "help": "rows to show"},
    "job": {"choices": list(_STREAMS)},
    "name": {
        "choices": sorted(all_queries()),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "statement": {"help": "SQL over the tables and reports of the lake"},
}
_RUN_FLAGS = ("--closed-days", "--strict", "--incremental")
_STREAM_OPTIONS = ("--every", "--files-per-batch", "--buckets", "--compact")
_COMMANDS: dict[str, tuple[Handler, tuple[str, ...]]] = {}


def _register_command(name: str, *arguments: str) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        _COMMANDS[name] = handler, arguments
        return handler

    return register


def _open_lake(spark: SparkSession, args: Namespace) -> Lake:
    return Lake(spark, args.lake, args.database)


def _get_watched_symbols(spark: SparkSession, args: Namespace) -> DataFrame:
    tables = Tables(spark, args.data)
    if args.symbols is None and tables.has("watchlists"):
        return watched(tables.watchlists)
    return watched(
        defaults.single_watchlist(spark, args.symbols or defaults.DEFAULT_SYMBOLS)
    )


def _load_symbol_metadata(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.sheet:
        return read_sheet(spark, args.sheet)
    tables = Tables(spark, args.data)
    return (
        tables.symbol_metadata
        if tables.has("symbol_metadata")
        else defaults.large_cap_metadata(spark)
    )


def _load_holidays(spark: SparkSession, args: Namespace) -> DataFrame:
    tables = Tables(spark, args.data)
    return (
        tables.market_holidays
        if tables.has("market_holidays")
        else defaults.exchange_holidays(spark)
    )


def _save_or_show(result: DataFrame, args: Namespace) -> None:
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=False)


@_register_command(
    "run", "--lake", "--data", "--date", "--run-id", "--symbols", "--sheet", *_RUN_FLAGS
)
def _run(spark: SparkSession, args: Namespace) -> None:
    """The whole daily job for one date."""
    files = Tables(spark, args.data).vendor_files
    inputs = daily.DailyInputs(
        files,
        _get_watched_symbols(spark, args),
        _load_symbol_metadata(spark, args),
        _load_holidays(spark, args),
    )
    options = {
        "closed_days": args.closed_days,
        "strict": args.strict,
        "incremental": args.incremental,
    }
    daily.run_day(_open_lake(spark, args), inputs, args.date, args.run_id, **options)


@_register_command("ingest", "--lake", "--data", "--date", "--symbols")
def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Land one date's vendor files in the raw layer."""
    files = Tables(spark, args.data).vendor_files
    if ingest.ingest(
        _open_lake(spark, args), files, _get_watched_symbols(spark, args), [args.date]
    ).failed_dates:
        raise NothingLandedError(f"No watched symbol was delivered for {args.date}")


@_register_command("validate", "--lake", "--date", "--strict")
def _validate(spark: SparkSession, args: Namespace) -> None:
    """Report the issues of one date's landed bars."""
    lake = _open_lake(spark, args)
    ingest.validate(lake, lake.raw.read([args.date]), [args.date], strict=args.strict)


@_register_command("transform", "--date", "--input", "--output", "--across-gaps")
def _transform(spark: SparkSession, args: Namespace) -> None:
    """Turn one date of a raw folder into processed and quarantined bars."""
    transform.transform_date(
        spark, args.date, args.input, args.output, across_gaps=args.across_gaps
    )


@_register_command("load", "--lake", "--date", "--run-id")
def _load(spark: SparkSession, args: Namespace) -> None:
    """Replace one date of the warehouse table with its processed bars."""
    load.load_dates(
        _open_lake(spark, args), [args.date], args.run_id
    ).require_all_dates()


@_register_command("marts", "--lake", "--data", "--sheet", "--incremental")
def _marts(spark: SparkSession, args: Namespace) -> None:
    """Reload the symbol table and rebuild staging and both marts, or refresh them for the loads since."""
    update_models = marts.refresh_models if args.incremental else marts.rebuild_models
    update_models(_open_lake(spark, args), _load_symbol_metadata(spark, args))


@_register_command("test", "--lake", "--marts")
def _test(spark: SparkSession, args: Namespace) -> None:
    """Run the data tests on the warehouse and staging."""
    lake = _open_lake(spark, args)
    marts.run_data_tests(lake).show(truncate=False)
    if args.marts:
        marts.run_mart_tests(lake).show(truncate=False)


@_register_command(
    "backfill",
    "--lake",
    "--data",
    "--start",
    "--end",
    "--run-id",
    "--sheet",
    "--closed-days",
)
def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Process a date range from the raw layer to the marts."""
    lake = _open_lake(spark, args)
    inputs = (
        lake.raw.read_between(args.start - ONE_DAY, args.end),
        _load_holidays(spark, args),
        _load_symbol_metadata(spark, args),
    )
    backfill.backfill(
        lake, *inputs, args.start, args.end, args.run_id, closed_days=args.closed_days
    )


@_register_command("reload", "--lake", "--run-id")
def _reload(spark: SparkSession, args: Namespace) -> None:
    """Load again the dates that got late or corrected bars."""
    lake = _open_lake(spark, args)
    backfill.reload_late_dates(lake, lake.raw.read(), args.run_id)


@_register_command("catch-up", "--lake", "--data", "--run-id", "--symbols", "--sheet")
def _catch_up(spark: SparkSession, args: Namespace) -> None:
    """Land and load all the vendor's files, corrections and missed days alike, and refresh the marts."""
    lake = _open_lake(spark, args)
    backfill.load_deliveries(
        lake,
        Tables(spark, args.data).vendor_files,
        _get_watched_symbols(spark, args),
        args.run_id,
    )
    marts.refresh_models(lake, _load_symbol_metadata(spark, args))
    marts.run_data_tests(lake)


@_register_command("report", "--lake", "--date", "--rows", "--save")
def _report(spark: SparkSession, args: Namespace) -> None:
    """Show a date's summary, and the symbols that failed, have issues or were quarantined."""
    lake = _open_lake(spark, args)
    date_filter = f"run_date = '{args.date}'"
    reports.publish_reports(lake)
    spark.table(lake.database.qualified("run_summaries")).where(date_filter).show(
        truncate=False
    )
    _save_or_show(
        reports.read_findings(lake)
        .where(date_filter)
        .orderBy("is_failed", "symbol", ascending=[False, True]),
        args,
    )


@_register_command("resume", "--lake", "--data", "--run-id")
def _resume(spark: SparkSession, args: Namespace) -> None:
    """Load the trading days that the scheduler's log shows as unfinished."""
    lake = _open_lake(spark, args)
    backfill.resume(
        lake,
        lake.raw.read(),
        Tables(spark, args.data).job_runs,
        _load_holidays(spark, args),
        args.run_id,
    )


@_register_command("import-table", "--lake", "--data")
def _import_table(spark: SparkSession, args: Namespace) -> None:
    """Add the landings of the raw_bars table to the raw layer."""
    ingest.import_landings(_open_lake(spark, args), Tables(spark, args.data).raw_bars)


@_register_command("import-folders", "--lake", "--input", "--only")
def _import_folders(spark: SparkSession, args: Namespace) -> None:
    """Land the Parquet files of date=YYYY-MM-DD/symbol=NAME folders, reporting empty and unreadable ones."""
    if not exchange.import_date_folders(
        _open_lake(spark, args), args.input, args.only
    ).rows:
        raise NothingLandedError(f"{args.input} holds no bar")


@_register_command("export-folders", "--lake", "--date", "--output")
def _export_folders(spark: SparkSession, args: Namespace) -> None:
    """Write one date's processed bars as date=YYYY-MM-DD/symbol=NAME folders, for tools that expect those."""
    if not exchange.export_date(_open_lake(spark, args), args.date, args.output):
        raise EmptyOutputError(
            f"{args.date} has no processed bars; its export was left as it was"
        )


@_register_command("compact", "--lake")
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Write the monthly copy of the current bars and the table of all their versions."""
    lake = _open_lake(spark, args)
    compaction.compact(lake, lake.raw.read())
    compaction.write_bar_versions(lake, lake.raw.read())


@_register_command("train", "--lake", "--cutoff", "--model")
def _train(spark: SparkSession, args: Namespace) -> None:
    """Fit the regime model on the rolling mart before a date, and save it with its accuracy on later dates."""
    regime_classifier.train_and_score(
        _open_lake(spark, args).rolling_mart.read(), args.cutoff, args.model
    )


@_register_command("predict", "--lake", "--date", "--model", "--rows", "--save")
def _predict(spark: SparkSession, args: Namespace) -> None:
    """Predict from one date's mart rows each symbol's volatility regime 20 bars later."""
    _save_or_show(
        regime_classifier.predict_day(
            _open_lake(spark, args).rolling_mart.read(), args.date, args.model
        ),
        args,
    )


@_register_command(
    "stream",
    "job",
    "--input",
    "--output",
    "--data",
    "--symbols",
    "--sheet",
    *_STREAM_OPTIONS,
)
def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on the Parquet files that arrive in a folder."""
    schema = TABLE_SCHEMAS["vendor_files" if args.job == "vendor-files" else "raw_bars"]
    input_stream = read_parquet_stream(spark, args.input, schema, args.files_per_batch)
    job = _STREAMS[args.job](spark, args)
    if args.compact:
        job.compact()
    job.start(input_stream, args.every).awaitTermination()


@_register_command("sql", "statement", "--lake", "--rows", "--save")
def _sql(spark: SparkSession, args: Namespace) -> None:
    """Query the lake's tables by name."""
    marts.register_all(_open_lake(spark, args))
    spark.catalog.setCurrentDatabase(args.database)
    _save_or_show(spark.sql(args.statement), args)


@_register_command("query", "name", "--data", "--rows", "--save")
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query on a folder of input tables."""
    _save_or_show(all_queries()[args.name](spark, args.data), args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="barlake", description="Jobs and queries on daily market bars."
    )
    parser.add_argument(
        "--database", default="barlake", help="catalog database of the lake's tables"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("barlake").setLevel(logging.INFO)
    try:
        args.handler(SparkSession.getActiveSession() or build_session(), args)
    except GateError as error:
        log.error("%s", error)
        return 1
    return 0
