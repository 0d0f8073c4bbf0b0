"""Command-line interface. Run with ``python -m evenkeel <command>`` or via ``spark-submit``."""

import argparse
import logging
import os
import time
from collections.abc import Callable, Sequence
from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from evenkeel import dashboard, filesystem, models, plans, quality, reports, streaming
from evenkeel.config import PUBLISHED_TABLES
from evenkeel.dashboard.page import Dashboard, saved_views
from evenkeel.dashboard.sessions import open_master
from evenkeel.functions.columns import start_of_day
from evenkeel.operators.buckets import BucketSpec
from evenkeel.plans import drops, extract, load, transform
from evenkeel.plans.colocated import BucketedMaster
from evenkeel.quality.files import build_manifest
from evenkeel.sources import tables
from evenkeel.sources.jdbc import Database, RowCountMismatchError
from evenkeel.sources.landing import list_drops, read_drop_folders
from evenkeel.streaming import metrics, responses, runner, status
from evenkeel.workspace import cached, store

log = logging.getLogger("evenkeel")

EXIT_MISSING_INPUT = 2
EXIT_TABLES_DIFFER = 3

# Resource sizing and the master URL are configured through spark-submit.
SESSION_SETTINGS = {"spark.ui.enabled": "false"}

JOBS = {
    name: getattr(package, name)
    for package in (plans, quality, dashboard, reports, models, streaming)
    for name in package.__all__
}
RESPONSE_STREAMS = {
    "curate": responses.curate_stream,
    "metrics": metrics.live_metrics,
    "days": metrics.daily_stress,
    "students": status.student_status,
}


def _build_database(args: argparse.Namespace) -> Database:
    password = os.environ.get("PGPASSWORD", "")
    if args.jdbc_url:
        credentials = {"user": args.user, "password": password} if password else {}
        return Database(args.jdbc_url, credentials, args.connections)
    return Database.postgres(
        args.host, args.port, args.dbname, args.user, password, args.connections
    )


def _read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(filesystem.escape_glob(path))


def _read_landing_files(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return (
        _read_parquet(spark, args.source)
        if args.table
        else list_drops(spark, args.source)
    )


def _manifest(spark: SparkSession, args: argparse.Namespace) -> None:
    store(build_manifest(_read_landing_files(spark, args)), args.output).show(
        truncate=60
    )


def _run_check(spark: SparkSession, args: argparse.Namespace) -> None:
    extract.require_inputs(extract.find_missing(_read_landing_files(spark, args)))


def _run_extract(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.table:
        extracted = extract.stage_inputs(_read_landing_files(spark, args), args.output)
    else:
        extracted = extract.stage_folders(spark, args.source, args.output)
    extract.require_inputs(extracted.missing)


def _run_pack(spark: SparkSession, args: argparse.Namespace) -> None:
    store(read_drop_folders(spark, args.source), args.output)


def _run_drops(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.table:
        report = drops.run_drops(_read_landing_files(spark, args), args.output)
    else:
        report = drops.run_drop_folders(spark, args.source, args.output)
    store(report, f"{args.output}/report").groupBy("status").count().show()


def _transform_settings(args: argparse.Namespace) -> dict:
    bucket_spec = BucketSpec(
        args.bucket_column,
        args.bucket_into,
        args.quantiles,
        args.labels,
        args.rank_error,
    )
    return {
        "multiline": args.multiline,
        "by_value": args.by_value,
        "bucketing": bucket_spec,
        "keep_versions": args.keep_versions,
    }


def _run_transform(spark: SparkSession, args: argparse.Namespace) -> None:
    transform.transform_folder(
        spark, args.source, args.output, **_transform_settings(args)
    )


def _run_load(spark: SparkSession, args: argparse.Namespace) -> None:
    database = _build_database(args)
    load.publish(spark, args.tables, database, args.version)
    load.describe_published(spark, database).show(truncate=False)


def _run_verify(spark: SparkSession, args: argparse.Namespace) -> None:
    mismatched_tables = []
    for name in args.name or PUBLISHED_TABLES:
        diff_df = load.verify_rows(
            spark, args.tables, _build_database(args), name, args.version
        )
        if not store(diff_df, f"{args.output}/{name}_differences").isEmpty():
            mismatched_tables.append(name)
    if mismatched_tables:
        raise RowCountMismatchError(
            f"The database differs in {', '.join(mismatched_tables)}; see {args.output}."
        )


def _run_pipeline(spark: SparkSession, args: argparse.Namespace) -> None:
    counts = load.files_to_database(
        spark,
        args.source,
        args.output,
        _build_database(args),
        **_transform_settings(args),
    )
    counts.show(truncate=False)


def _run_deliver(spark: SparkSession, args: argparse.Namespace) -> None:
    bucketed_master = BucketedMaster(spark, args.folder, args.buckets)
    updated_buckets = bucketed_master.deliver(
        *tables.read_survey_tables(spark, args.data_dir).values()
    )
    log.info("Joined %d bucket(s) of the master anew", len(updated_buckets))


def _run_dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.master:
        master = _read_parquet(spark, args.master)
    else:
        master = open_master(spark, _build_database(args), args.upload)
    selection: dict[str, list[str]] = {}
    for facet, value in args.select:
        selection.setdefault(facet, []).append(value)
    views = (
        saved_views(_read_parquet(spark, args.views)) if args.views else {0: selection}
    )
    with cached(master):
        if master.isEmpty():
            log.warning("The table has no rows, so there is no page.")
            return
        Dashboard(master, views).publish(args.output)["metrics"].show(truncate=False)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.name == "drops":
        landing_stream = runner.read_landing_stream(
            spark, args.data_dir, args.files_per_batch
        )
        status.drop_readiness(landing_stream, args.folder, args.every)
        return
    responses_stream = runner.read_responses_stream(
        spark, args.data_dir, args.files_per_batch
    )
    if args.name == "master":
        responses_df = tables.read_responses(spark, args.data_dir)
        history_df = responses_df.filter(
            col("received_at") < start_of_day(args.history_end)
        )
        profiles_df = tables.read_profiles(spark, args.data_dir)
        responses.extend_master(
            responses_stream, history_df, profiles_df, args.folder, args.every
        )
    else:
        RESPONSE_STREAMS[args.name](responses_stream, args.folder, args.every)


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    result = JOBS[args.name](spark, args.data_dir)
    (store(result, args.output) if args.output else result).show(truncate=60)


def _parse_facet_filter(text: str) -> tuple[str, str]:
    facet, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected FACET=VALUE")
    return facet, value


def _build_parent_parsers() -> tuple[argparse.ArgumentParser, ...]:
    landing_parser = argparse.ArgumentParser(add_help=False)
    landing_parser.add_argument(
        "source", help="one source folder, or a folder with one subfolder per drop"
    )
    landing_parser.add_argument(
        "--table", action="store_true", help="the source is a Parquet landing table"
    )

    transform_parser = argparse.ArgumentParser(add_help=False)
    transform_parser.add_argument(
        "source", help="the folder that holds the two CSV files"
    )
    transform_parser.add_argument(
        "output", help="the folder for the three Parquet tables"
    )
    transform_parser.add_argument(
        "--multiline", action="store_true", help="quoted fields hold line breaks"
    )
    transform_parser.add_argument(
        "--by-value",
        action="store_true",
        help="declare no column; type each by all of its cells",
    )
    transform_parser.add_argument(
        "--keep-versions",
        type=int,
        metavar="N",
        help="store the run as a version, and keep N",
    )
    bucket_group = transform_parser.add_argument_group("buckets")
    defaults = BucketSpec()
    bucket_group.add_argument(
        "--bucket-column", default=defaults.column, help="the column to label"
    )
    bucket_group.add_argument(
        "--bucket-into", default=defaults.into, help="the column for the labels"
    )
    bucket_group.add_argument(
        "--quantiles", type=Fraction, nargs="+", default=defaults.probs
    )
    bucket_group.add_argument(
        "--labels", nargs="+", default=defaults.labels, help="from least to greatest"
    )
    bucket_group.add_argument(
        "--rank-error", type=float, default=defaults.relative_error, help="0: exact"
    )

    tables_parser = argparse.ArgumentParser(add_help=False)
    tables_parser.add_argument("tables", help="the output folder of a transform")
    tables_parser.add_argument(
        "--version", type=int, help="a kept version (default: the current one)"
    )

    db_parser = argparse.ArgumentParser(add_help=False)
    db_group = db_parser.add_argument_group(
        "database", "The password is read from PGPASSWORD."
    )
    db_group.add_argument("--host", default=os.environ.get("PGHOST", "localhost"))
    db_group.add_argument("--port", type=int, default=os.environ.get("PGPORT", "5432"))
    db_group.add_argument("--dbname", default=os.environ.get("PGDATABASE", "postgres"))
    db_group.add_argument("--user", default=os.environ.get("PGUSER", "postgres"))
    db_group.add_argument(
        "--jdbc-url", help="any other database, in place of host, port and name"
    )
    db_group.add_argument(
        "--connections", type=int, default=8, help="per table (default: 8)"
    )
    return landing_parser, transform_parser, tables_parser, db_parser


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="evenkeel", description="Campus well-being surveys on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    landing_parser, transform_parser, tables_parser, db_parser = _build_parent_parsers()

    def add_command(
        name: str, handler: Callable | None, summary: str, *parents
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(action=handler)
        return subparser

    add_command(
        "run",
        _run_pipeline,
        "Extract, transform and load one source folder.",
        transform_parser,
        db_parser,
    )
    add_command(
        "transform",
        _run_transform,
        "Store the curated and master tables of one folder.",
        transform_parser,
    )
    add_command(
        "load",
        _run_load,
        "Publish the stored tables to the database.",
        tables_parser,
        db_parser,
    )
    verify_parser = add_command(
        "verify",
        _run_verify,
        "Compare published and stored rows.",
        tables_parser,
        db_parser,
    )
    verify_parser.add_argument("output", help="the folder for the rows that differ")
    verify_parser.add_argument(
        "--name", action="append", help="a table to compare (default: all three)"
    )
    manifest_parser = add_command(
        "manifest", _manifest, "List the CSV files of every drop.", landing_parser
    )
    manifest_parser.add_argument("output")
    add_command(
        "check",
        _run_check,
        "Report every required file that a drop lacks.",
        landing_parser,
    )
    add_command(
        "extract",
        _run_extract,
        "Stage the files of all complete drops.",
        landing_parser,
    ).add_argument("output")
    add_command(
        "drops", _run_drops, "Extract and transform all drops.", landing_parser
    ).add_argument("output")
    pack_parser = add_command(
        "pack", _run_pack, "Pack the small files of many drops into a landing table."
    )
    pack_parser.add_argument("source", help="a folder with one subfolder per drop")
    pack_parser.add_argument("output")
    deliver_parser = add_command(
        "deliver", _run_deliver, "Add rows to a master that is stored in buckets."
    )
    deliver_parser.add_argument(
        "data_dir", help="the folder that holds the two raw tables to add"
    )
    deliver_parser.add_argument("folder", help="the folder of the bucketed tables")
    deliver_parser.add_argument("--buckets", type=int, help="for the first delivery")

    dashboard_parser = add_command(
        "dashboard",
        _run_dashboard,
        "Store the dashboard's metrics, options and preview.",
        db_parser,
    )
    dashboard_parser.add_argument("output")
    source_group = dashboard_parser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--upload", help="show this CSV file instead of the published master"
    )
    source_group.add_argument(
        "--master", help="show this Parquet table instead of the published master"
    )
    filter_group = dashboard_parser.add_mutually_exclusive_group()
    filter_group.add_argument(
        "--select",
        type=_parse_facet_filter,
        action="append",
        default=[],
        metavar="FACET=VALUE",
    )
    filter_group.add_argument("--views", help="a Parquet table of saved selections")

    stream_parser = add_command(
        "stream", _run_stream, "Keep a stored table current while files arrive."
    )
    stream_parser.add_argument("name", choices=[*RESPONSE_STREAMS, "master", "drops"])
    stream_parser.add_argument("data_dir", help="the folder that holds the raw tables")
    stream_parser.add_argument(
        "folder", help="the folder for the table and the stream's progress"
    )
    stream_parser.add_argument(
        "--every", help="keep running, with a batch every '1 minute' or the like"
    )
    stream_parser.add_argument(
        "--files-per-batch", type=int, help="default: all that have arrived"
    )
    stream_parser.add_argument(
        "--history-end",
        type=date.fromisoformat,
        default=date.today(),
        help="for master: freeze the cuts of the rows received before this day (default: today)",
    )

    job_parser = add_command(
        "job", _run_job, "Run one of the named jobs on a data folder."
    )
    job_parser.add_argument("name", choices=JOBS, metavar="name")
    job_parser.add_argument("data_dir", help="the folder that holds the raw tables")
    job_parser.add_argument("--output", help="also store the result here, as Parquet")
    add_command("jobs", None, "List the named jobs.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in JOBS.items():
            print(f"{name:34}{job.__doc__.splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"evenkeel {args.command}").config(
        map=SESSION_SETTINGS
    )
    start_time = time.monotonic()
    try:
        args.action(builder.getOrCreate(), args)
    except extract.MissingInputs as error:
        log.error("%s", error)
        return EXIT_MISSING_INPUT
    except RowCountMismatchError as error:
        log.error("%s", error)
        return EXIT_TABLES_DIFFER
    log.info("Finished %s in %.1f s", args.command, time.monotonic() - start_time)
    return 0
