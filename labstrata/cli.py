"""Command-line interface for running data lake jobs and predefined queries."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from labstrata.hospital import TABLES, exams_by_patient
from labstrata.lake.compact import compact
from labstrata.lake.config import ConfigError, LakeConfig
from labstrata.lake.erase import erase
from labstrata.lake.ingest import ingest_stage
from labstrata.lake.normalize import UndeclaredTableError, normalize
from labstrata.lake.publish import publish
from labstrata.lake.repair import REPAIRED, repair_exams
from labstrata.lake.report import render_bar_chart, report
from labstrata.lake.retract import retract_load
from labstrata.lake.run import JobFailedError, run_from_stage
from labstrata.plans.catalog import QUERIES
from labstrata.quality import deliveries
from labstrata.session import with_small_splits
from labstrata.sources.archives import read_archives
from labstrata.sources.stage import read_deliveries
from labstrata.streaming.run import run_incrementally

log = logging.getLogger(__name__)

Command = Callable[[argparse.Namespace], None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code, which tells a scheduler whether it failed."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("labstrata").setLevel(logging.INFO)
    try:
        options.command(options)
    except (
        ConfigError,
        JobFailedError,
        UndeclaredTableError,
        OSError,
        PySparkException,
    ) as error:
        log.error("%s", error)
        return 1
    return 0


def _run(options: argparse.Namespace) -> None:
    """Ingest, normalize and publish, resuming any unfinished run."""
    lake = _get_lake_config(options)
    spark = _get_spark_session(options)
    run_kwargs = {"resume": not options.start_over, "stop_after": options.stop_after}
    run_from_stage(
        spark,
        lake,
        options.date,
        archives=_read_optional_archives(spark, options),
        **run_kwargs,
    )


def _ingest(options: argparse.Namespace) -> None:
    """Overwrite the raw tables from the staged files and any zip archives."""
    lake = _get_lake_config(options)
    spark = _get_spark_session(options)
    ingest_stage(
        spark, lake, options.date, archives=_read_optional_archives(spark, options)
    )


def _append(options: argparse.Namespace) -> None:
    """Append new files from the yyyy-MM-dd staging subfolders to all layers, exactly once."""
    lake = _get_lake_config(options)
    run_incrementally(_get_spark_session(options), lake, options.date.year)


def _normalize(options: argparse.Namespace) -> None:
    """Clean every raw table and split it into valid (hot) and rejected rows."""
    lake = _get_lake_config(options)
    normalize(_get_spark_session(options), lake)


def _publish(options: argparse.Namespace) -> None:
    """Join exams and patients from the hot zone into the service table and its extract."""
    lake = _get_lake_config(options)
    publish(_get_spark_session(options), lake, exams_by_patient(options.date.year))


def _compact(options: argparse.Namespace) -> None:
    """Compact the small files left by appends in the service table and its extract."""
    lake = _get_lake_config(options)
    spark = _get_spark_session(options)
    spec = exams_by_patient(date.today().year)
    compact(spark, lake.service_table(spec.name), spec.partition_by)
    for extract in spec.extracts:
        compact(spark, lake.service_table(extract.name), [])


def _repair(options: argparse.Namespace) -> None:
    """Impute the origin or name of rejected exams where unambiguous, and write them to a separate zone."""
    lake = _get_lake_config(options)
    _print_rows(
        repair_exams(_get_spark_session(options), lake).groupBy(REPAIRED).count(),
        options,
    )


def _retract(options: argparse.Namespace) -> None:
    """Roll back one load from the raw, curated and service layers."""
    lake = _get_lake_config(options)
    retract_load(
        _get_spark_session(options), lake, exams_by_patient(options.year), options.load
    )


def _erase(options: argparse.Namespace) -> None:
    """Delete the patients listed in a Parquet table of erasure requests from all layers and from history."""
    lake = _get_lake_config(options)
    spark = _get_spark_session(options)
    _print_rows(erase(spark.read.parquet(options.requests), lake), options)


def _check(options: argparse.Namespace) -> None:
    """Audit staged files, including daily folders, for routing, header drift, malformed lines and redeliveries."""
    lake = _get_lake_config(options)
    spark = _get_spark_session(options)
    lines = read_deliveries(spark, lake.stage, options.date)
    audits = {
        "routing": deliveries.file_routing(lines),
        "headers": deliveries.header_drift(lines, TABLES),
        "lines": deliveries.malformed_lines(lines),
        "redeliveries": deliveries.redelivery_changes(lines),
    }
    for name, audit_df in audits.items():
        if options.output:
            audit_df.write.parquet(f"{options.output}/{name}")
        else:
            _print_rows(audit_df.orderBy(*audit_df.columns), options)


def _report(options: argparse.Namespace) -> None:
    """Chart the qualitative results per analyte in the single-state extract."""
    service_path = options.service_path or _get_lake_config(options).service
    print(
        render_bar_chart(
            report(_get_spark_session(options), service_path), options.rows
        )
    )


def _queries(options: argparse.Namespace) -> None:
    """List the predefined queries."""
    for name, query in QUERIES.items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _query(options: argparse.Namespace) -> None:
    """Run a predefined query on a folder of input tables, such as a lake's raw layer."""
    result_df = QUERIES[options.name](_get_spark_session(options), options.data_dir)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        _print_rows(result_df, options)


def _build_parser() -> argparse.ArgumentParser:
    lake_parser, date_parser, archives_parser, display_parser = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    lake_parser.add_argument(
        "--lake", help="the root of all layers (default: the *_PATH variables)"
    )
    date_parser.add_argument(
        "--date", type=date.fromisoformat, default=date.today(), help="default: today"
    )
    archives_parser.add_argument(
        "--archives",
        default=os.environ.get("ZIP_FILE_PATH"),
        help="a zip file, or a folder or glob of them (default: $ZIP_FILE_PATH)",
    )
    display_parser.add_argument(
        "--rows", type=int, help="print only so many rows (default: all)"
    )

    parser = argparse.ArgumentParser(prog="labstrata", description=__doc__)
    parser.add_argument(
        "--master",
        default=os.environ.get("SPARK_MASTER"),
        help="default: $SPARK_MASTER",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__, parents=parents
        )
        subparser.set_defaults(command=command)
        return subparser

    run_parser = add_command("run", _run, lake_parser, date_parser, archives_parser)
    run_parser.add_argument(
        "--start-over", action="store_true", help="abandon an unfinished run"
    )
    run_parser.add_argument(
        "--stop-after", metavar="STEP", help="such as 'load' or 'normalize exames'"
    )
    add_command("ingest", _ingest, lake_parser, date_parser, archives_parser)
    add_command("append", _append, lake_parser, date_parser)
    add_command("normalize", _normalize, lake_parser)
    add_command("publish", _publish, lake_parser, date_parser)
    add_command("compact", _compact, lake_parser)
    add_command("repair", _repair, lake_parser, display_parser)
    retract_parser = add_command("retract", _retract, lake_parser)
    retract_parser.add_argument("load", type=date.fromisoformat, metavar="LOAD_DATE")
    retract_parser.add_argument(
        "--year", type=int, required=True, help="the year that ages were published for"
    )
    add_command("erase", _erase, lake_parser, display_parser).add_argument(
        "requests", metavar="REQUESTS"
    )
    check_parser = add_command(
        "check", _check, lake_parser, date_parser, display_parser
    )
    check_parser.add_argument(
        "--output", help="a new folder for the findings, as Parquet tables"
    )
    add_command("report", _report, lake_parser, display_parser).add_argument(
        "--service-path", help="the service folder alone"
    )
    add_command("queries", _queries)
    query_parser = add_command("query", _query, display_parser)
    query_parser.add_argument("name", choices=QUERIES, metavar="NAME")
    query_parser.add_argument("data_dir", metavar="DATA_DIR")
    query_parser.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    return parser


def _get_lake_config(options: argparse.Namespace) -> LakeConfig:
    return (
        LakeConfig.under(options.lake)
        if options.lake
        else LakeConfig.from_environment(os.environ)
    )


def _get_spark_session(options: argparse.Namespace) -> SparkSession:
    builder = SparkSession.builder.appName("labstrata")
    return with_small_splits(
        (builder.master(options.master) if options.master else builder).getOrCreate()
    )


def _read_optional_archives(
    spark: SparkSession, options: argparse.Namespace
) -> DataFrame | None:
    return read_archives(spark, options.archives) if options.archives else None


def _print_rows(df: DataFrame, options: argparse.Namespace) -> None:
    """Print a header and tab-separated rows, fetching one partition at a time."""
    print(*df.columns, sep="\t")
    for row in (
        df if options.rows is None else df.limit(options.rows)
    ).toLocalIterator():
        print(*("" if value is None else value for value in row), sep="\t")
    print()
