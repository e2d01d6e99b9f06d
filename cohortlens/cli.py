"""Command-line interface with one subcommand per job. Exits with a non-zero status on any failure."""

import argparse
import inspect
import json
import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from cohortlens import storage
from cohortlens.functions.risk import RISK_LEVELS
from cohortlens.models.risk import train_risk_model
from cohortlens.operators.cohorts import STANDARD_COHORT, Cohort, Range
from cohortlens.operators.deliveries import CANDIDATE_FILE_NAMES
from cohortlens.plans import (
    chain,
    database_loading,
    loading,
    modelling,
    publishing,
    scenarios,
    staging,
)
from cohortlens.queries.catalog import named_queries
from cohortlens.runtime import build_session
from cohortlens.schema import PATIENTS
from cohortlens.sources.csv_files import (
    INPUT_ORDER,
    scan_delivery_folders,
    scan_header_csv,
    scan_lines,
)
from cohortlens.sources.jdbc import Database, scan_jdbc
from cohortlens.sources.store import PatientStore
from cohortlens.streaming import figures, latest, records
from cohortlens.streaming.feed import Feed

# Read credentials from environment variables to keep them out of process listings and shell history.
_CREDENTIAL_ENV_VARS = {
    "user": "COHORTLENS_DB_USER",
    "password": "COHORTLENS_DB_PASSWORD",
}

Arguments = argparse.Namespace
Option = Callable[[argparse.ArgumentParser], object]

_COMMANDS: dict[str, tuple[Callable, Sequence[Option]]] = {}


def _command(name: str, *options: Option) -> Callable:
    def register(handler: Callable) -> Callable:
        _COMMANDS[name] = handler, options
        return handler

    return register


def _option(*flags: str, **kwargs) -> Option:
    return lambda parser: parser.add_argument(*flags, **kwargs)


def _path_option(flag: str, help_text: str) -> Option:
    return _option(flag, required=True, metavar="PATH", help=help_text)


def _range_option(flag: str, default: Range | None) -> Option:
    def parse_bound(text: str) -> int | None:
        return None if text == "any" else int(text)

    help_text = "included ends, each a number or 'any' (default: %(default)s)"
    return _option(
        flag,
        nargs=2,
        type=parse_bound,
        default=default,
        metavar=("LOW", "HIGH"),
        help=help_text,
    )


def _filter_options(defaults: Cohort) -> list[Option]:
    return [
        _range_option("--age", defaults.age),
        _option("--gender"),
        _range_option("--cholesterol", defaults.cholesterol),
        _range_option("--bp", defaults.resting_bp),
        _option("--disease-status", type=int, choices=(0, 1)),
        _option("--risk-levels", nargs="+", choices=RISK_LEVELS),
    ]


def _patient_source(parser: argparse.ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--store", metavar="PATH", help="read the patient store in this folder"
    )
    source_group.add_argument(
        "--parquet", metavar="PATH", help="read stored records from Parquet files"
    )
    source_group.add_argument("--jdbc-url", help="read from a relational database")
    parser.add_argument(
        "--table", default="patients", help="with --jdbc-url: a table or a SELECT"
    )
    parser.add_argument(
        "--key",
        default="patient_id",
        help="with --jdbc-url: the column that divides the read",
    )
    _DATABASE_OPTION(parser)


def _staged_source(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--csv",
        nargs="+",
        required=True,
        metavar="PATH",
        help="the first that exists is read",
    )
    parser.add_argument(
        "--multi-line", action="store_true", help="allow line breaks in quoted fields"
    )


def _database_target(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--jdbc-url", required=True)
    parser.add_argument("--table", default="patients")


def _delivery_source(parser: argparse.ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--folders", metavar="PATH", help="a folder with one subfolder per delivery"
    )
    source_group.add_argument(
        "--uploads", metavar="PATH", help="a Parquet table of delivered files"
    )


def _feed_options(parser: argparse.ArgumentParser) -> None:
    _path_option("--landing", "the folder in which Parquet files land")(parser)
    _path_option("--checkpoint", "this job's own checkpoint folder")(parser)
    _OUTPUT_OPTION(parser)
    parser.add_argument(
        "--max-files",
        type=int,
        default=Feed.max_files_per_batch,
        help="files per batch",
    )
    parser.add_argument(
        "--interval", help="keep running, with a batch this often, such as '1 minute'"
    )


_OUTPUT_OPTION = _path_option("--output", "where the results go")
_QUARANTINE_OPTION = _path_option("--quarantine", "where refused rows go")
_LANDING_OPTION = _path_option("--landing", "the folder of headerless CSV files")
_STORE_OPTION = _path_option("--store", "the patient store's folder")
_DATABASE_OPTION = _option(
    "--database", default="cardiac", help="the store's database in the Spark catalog"
)
_GEOGRAPHY_OPTION = _path_option("--geography", "a Parquet table of addresses")
_REPLACE_OPTION = _option(
    "--replace", action="store_true", help="replace a table that is already loaded"
)


def _build_database(args: Arguments) -> Database:
    return Database(
        args.jdbc_url,
        {k: os.environ[v] for k, v in _CREDENTIAL_ENV_VARS.items() if v in os.environ},
    )


def _build_cohort(args: Arguments) -> Cohort:
    return Cohort(
        args.age,
        args.gender,
        args.cholesterol,
        args.bp,
        args.disease_status,
        args.risk_levels,
    )


def _build_store(spark: SparkSession, args: Arguments) -> PatientStore:
    return PatientStore(spark, args.store, args.database)


def _read_staged_csv(spark: SparkSession, args: Arguments) -> DataFrame:
    return scan_header_csv(spark, args.csv, ordered=True, multi_line=args.multi_line)


def _read_patients(spark: SparkSession, args: Arguments) -> DataFrame:
    if args.jdbc_url:
        return scan_jdbc(spark, _build_database(args), args.table, args.key)
    if args.parquet:
        return spark.read.parquet(args.parquet)
    store = _build_store(spark, args) if storage.exists(spark, args.store) else None
    if not (store and store.deliveries()):
        raise FileNotFoundError(f"nothing has been loaded into {args.store}")
    return store.read(with_context=True)


def _build_feed(spark: SparkSession, args: Arguments) -> Feed:
    return Feed(spark, args.landing, args.checkpoint, args.max_files, args.interval)


@_command("stage", _LANDING_OPTION, _OUTPUT_OPTION, _QUARANTINE_OPTION)
def _stage(spark: SparkSession, args: Arguments):
    """Stage headerless files as CSV with named columns, and report what arrived."""
    return staging.stage_raw_files(spark, args.landing, args.output, args.quarantine)


@_command(
    "load",
    _staged_source,
    _STORE_OPTION,
    _DATABASE_OPTION,
    _QUARANTINE_OPTION,
    _REPLACE_OPTION,
)
def _load(spark: SparkSession, args: Arguments):
    """Clean staged CSV and load it into a new patient store."""
    store = _build_store(spark, args)
    return loading.load_patients(
        _read_staged_csv(spark, args), store, args.quarantine, INPUT_ORDER, args.replace
    )


@_command(
    "append",
    _staged_source,
    _STORE_OPTION,
    _DATABASE_OPTION,
    _QUARANTINE_OPTION,
    _option("--delivery", required=True),
)
def _append(spark: SparkSession, args: Arguments):
    """Append staged CSV to the store as a named delivery. Idempotent."""
    store = _build_store(spark, args)
    return loading.append_patients(
        _read_staged_csv(spark, args),
        store,
        args.delivery,
        args.quarantine,
        INPUT_ORDER,
    )


@_command(
    "setup-store",
    _delivery_source,
    _option(
        "--candidates",
        nargs="+",
        default=CANDIDATE_FILE_NAMES,
        metavar="NAME",
        help="most preferred first",
    ),
    _STORE_OPTION,
    _DATABASE_OPTION,
    _QUARANTINE_OPTION,
    _REPLACE_OPTION,
)
def _setup_store(spark: SparkSession, args: Arguments):
    """Load the first candidate file of every delivery folder into a new patient store."""
    uploads_df = (
        scan_delivery_folders(spark, args.folders)
        if args.folders
        else spark.read.parquet(args.uploads)
    )
    return loading.setup_patient_store(
        uploads_df,
        _build_store(spark, args),
        args.quarantine,
        args.candidates,
        args.replace,
    )


@_command(
    "load-database",
    _staged_source,
    _database_target,
    _option(
        "--delivery",
        help="a name under which it is stored only once; by default its content",
    ),
    _QUARANTINE_OPTION,
)
def _load_database(spark: SparkSession, args: Arguments):
    """Clean staged CSV and insert it into a relational database in a single transaction. Idempotent."""
    staged_df = _read_staged_csv(spark, args)
    database = _build_database(args)
    return database_loading.load_database(
        staged_df, database, args.table, args.quarantine, INPUT_ORDER, args.delivery
    )


@_command("commit-deliveries", _staged_source, _database_target, _OUTPUT_OPTION)
def _commit_deliveries(spark: SparkSession, args: Arguments):
    """Load a folder of staged CSV into a relational database, skipping files that are already loaded."""
    staged_df, (file_col, *order_cols) = _read_staged_csv(spark, args), INPUT_ORDER
    return database_loading.commit_deliveries(
        staged_df, _build_database(args), args.table, args.output, file_col, order_cols
    )


@_command(
    "load-to-scenarios",
    _staged_source,
    _GEOGRAPHY_OPTION,
    _STORE_OPTION,
    _DATABASE_OPTION,
    _OUTPUT_OPTION,
)
def _load_to_scenarios(spark: SparkSession, args: Arguments):
    """Load staged CSV into a new store, and publish the clinical, policy and personal views from it."""
    staged_df = _read_staged_csv(spark, args)
    geography_df = spark.read.parquet(args.geography)
    return scenarios.load_to_scenarios(
        staged_df, geography_df, _build_store(spark, args), args.output
    )


@_command("export", _patient_source, _OUTPUT_OPTION)
def _export(spark: SparkSession, args: Arguments):
    """Write the four dashboard extracts as CSV."""
    return publishing.export_extracts(_read_patients(spark, args), args.output)


@_command("report", _patient_source, _OUTPUT_OPTION)
def _report(spark: SparkSession, args: Arguments):
    """Write the seven standard analyses as CSV."""
    return publishing.analysis_report(_read_patients(spark, args), args.output)


@_command(
    "dashboard", _patient_source, _OUTPUT_OPTION, *_filter_options(STANDARD_COHORT)
)
def _dashboard(spark: SparkSession, args: Arguments):
    """Publish the KPIs and the data for every chart with the given filters applied."""
    marks_df = publishing.dashboard_refresh(
        _read_patients(spark, args), args.output, _build_cohort(args)
    )
    return marks_df.groupBy("chart").count().withColumnRenamed("count", "marks")


@_command(
    "linked-dashboard",
    _patient_source,
    _path_option("--picks", "a Parquet table of marks"),
    _OUTPUT_OPTION,
    *_filter_options(Cohort()),
)
def _linked_dashboard(spark: SparkSession, args: Arguments):
    """Publish the whole dashboard for each selection of clicked marks."""
    selections_df = spark.read.parquet(args.picks)
    marks_df = publishing.linked_dashboard(
        _read_patients(spark, args), selections_df, args.output, _build_cohort(args)
    )
    return marks_df.groupBy("chart").count().withColumnRenamed("count", "marks")


@_command(
    "raw-to-extracts",
    _LANDING_OPTION,
    _path_option("--work-dir", "use the same folder to resume"),
    _DATABASE_OPTION,
)
def _raw_to_extracts(spark: SparkSession, args: Arguments):
    """Stage, load and export headerless files in one resumable run."""
    return chain.raw_to_extracts(
        scan_lines(spark, args.landing), args.work_dir, args.database
    )


@_command("train", _patient_source, _OUTPUT_OPTION)
def _train(spark: SparkSession, args: Arguments):
    """Train and save the model used by live-risk-scoring."""
    train_risk_model(_read_patients(spark, args), args.output)


@_command("select-model", _patient_source, _OUTPUT_OPTION)
def _select_model(spark: SparkSession, args: Arguments):
    """Compare disease models on held-out patients, and save the best under 'model'."""
    return modelling.risk_model_selection(
        _read_patients(spark, args).to(PATIENTS), args.output
    )


@_command(
    "score",
    _staged_source,
    _path_option("--model", "the 'model' folder written by select-model"),
    _OUTPUT_OPTION,
)
def _score(spark: SparkSession, args: Arguments):
    """Score staged CSV with a saved model, including incomplete and undiagnosed records."""
    return modelling.batch_risk_scoring(
        _read_staged_csv(spark, args), args.model, args.output
    )


@_command(
    "refresh-extract",
    _feed_options,
    _option("--as-csv", action="store_true", help="instead of Parquet"),
)
def _refresh_extract(spark: SparkSession, args: Arguments):
    """Append newly landed records to the master extract."""
    records.refresh_extract(_build_feed(spark, args), args.output, args.as_csv)


@_command(
    "live-risk-scoring",
    _feed_options,
    _path_option("--model", "a folder written by train"),
)
def _live_risk_scoring(spark: SparkSession, args: Arguments):
    """Score a stream of staged records with a saved model."""
    records.live_risk_scoring(_build_feed(spark, args), args.model, args.output)


@_command("live-regional-prevalence", _feed_options, _GEOGRAPHY_OPTION)
def _live_regional_prevalence(spark: SparkSession, args: Arguments):
    """Update disease prevalence by region and area type as records arrive."""
    figures.live_regional_prevalence(
        _build_feed(spark, args), spark.read.parquet(args.geography), args.output
    )


def _register_stream_command(job: Callable[[Feed, str], None]) -> None:
    """Register a subcommand named after a streaming job that takes only a feed and an output path."""

    def handler(spark: SparkSession, args: Arguments) -> None:
        job(_build_feed(spark, args), args.output)

    handler.__doc__ = job.__doc__
    _command(job.__name__.replace("_", "-"), _feed_options)(handler)


_register_stream_command(records.stream_load_lines)
_register_stream_command(records.high_risk_alerts)
_register_stream_command(latest.live_latest_record)
_register_stream_command(figures.live_kpis)
_register_stream_command(figures.live_monthly_prevalence)
_register_stream_command(figures.refresh_statistics)


class _ListQueries(argparse.Action):
    def __call__(self, parser, namespace, values, option_string=None):
        for name, query in named_queries().items():
            print(f"{name:<29}{query.__doc__}")
        parser.exit()


@_command(
    "query",
    _option(
        "--list", action=_ListQueries, nargs=0, help="describe every query and exit"
    ),
    _option("name", choices=sorted(named_queries()), metavar="NAME", help="see --list"),
    _path_option("--data", "the folder of Parquet tables"),
    _option(
        "--output", metavar="PATH", help="write the whole result here, under 'result'"
    ),
)
def _query(spark: SparkSession, args: Arguments):
    """Run a predefined query over a data folder, and preview the result or write it in full."""
    query = named_queries()[args.name]
    accepts_output_dir = "output_dir" in inspect.signature(query).parameters
    result_df = (
        query(spark, args.data, args.output)
        if accepts_output_dir
        else query(spark, args.data)
    )
    if args.output is None:
        return result_df
    result_df.write.mode("overwrite").parquet(f"{args.output}/result")
    return None


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cohortlens", description="Cardiac cohort analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        summary = handler.__doc__.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(handler=handler)
        for add_option in options:
            add_option(subparser)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and print its result: a DataFrame as a table, or a report as JSON."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("cohortlens").setLevel(logging.INFO)
    result = args.handler(build_session(), args)
    if isinstance(result, DataFrame):
        result.show(40, truncate=False)
    elif result is not None:
        print(json.dumps(asdict(result), ensure_ascii=False))
