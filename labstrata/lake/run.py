"""End-to-end pipeline runs. Each job reads the previous layer from storage."""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from labstrata.hospital import TABLES, exams_by_patient
from labstrata.lake.config import LakeConfig
from labstrata.lake.ingest import IngestReport, ingest_archives, load_files
from labstrata.lake.normalize import curate_tables, find_raw_tables
from labstrata.lake.publish import publish
from labstrata.sources.stage import StageFile, claim_files, move_to_history
from labstrata.sources.storage import Storage

log = logging.getLogger(__name__)


class JobFailedError(RuntimeError):
    """Raised when a pipeline job fails. Downstream jobs are not started."""


def run_from_archives(
    archives: DataFrame, lake: LakeConfig, load_date: date, strict: bool = True
) -> IngestReport:
    """Run the pipeline from zipped exports to the service layer.

    The archives are not moved and every job overwrites its output, so an interrupted run can simply
    be rerun. Unless `strict`, a raw table without a spec is skipped instead of failing the run.
    """
    spark = archives.sparkSession
    with reported_job("ingest"):
        report = ingest_archives(archives, lake, load_date)
    with reported_job("normalize"):
        curate_tables(spark, lake, find_raw_tables(spark, lake, TABLES, strict))
    with reported_job("publish"):
        publish(spark, lake, exams_by_patient(load_date.year))
    return report


def run_from_stage(
    spark: SparkSession,
    lake: LakeConfig,
    load_date: date,
    strict: bool = True,
    resume: bool = True,
    stop_after: str | None = None,
    archives: DataFrame | None = None,
) -> list[str]:
    """Run the pipeline on the stage folder's files and any archives, and return the executed steps.

    The steps are `load`, `archive`, `normalize TABLE` for each table, and `publish`. Because the
    files are moved out of the stage mid-run, a journal records them and each completed step. If the
    previous run didn't finish, it is resumed with its original files and load date, and newer files
    are left for the next run. With `resume=False` it is abandoned instead.
    """
    storage = Storage(spark)
    journal_path = f"{lake.control}/run.json"
    journal = storage.read_note(journal_path) if resume else None
    if journal is None or "publish" in journal["done"]:
        files = [file.path for file in claim_files(spark, lake.stage)]
        journal = {"load_date": load_date.isoformat(), "files": files, "done": []}
    files = [StageFile(file) for file in journal["files"]]
    executed_steps = []
    for name, step in _iter_steps(
        spark, lake, files, archives, date.fromisoformat(journal["load_date"]), strict
    ):
        if name not in journal["done"]:
            with reported_job(name):
                step()
            executed_steps.append(name)
            journal["done"].append(name)
            storage.write_note(journal_path, journal)
        if name == stop_after:
            break
    return executed_steps


def _iter_steps(
    spark: SparkSession,
    lake: LakeConfig,
    files: list[StageFile],
    archives: DataFrame | None,
    load_date: date,
    strict: bool,
) -> Iterator[tuple[str, Callable[[], object]]]:
    def archive_files() -> None:
        remaining = set(files) & set(claim_files(spark, lake.stage))
        move_to_history(spark, remaining, lake.history_folder(load_date))

    yield "load", partial(load_files, spark, files, lake, load_date, archives=archives)
    yield "archive", archive_files
    with reported_job("find tables"):
        specs = find_raw_tables(spark, lake, TABLES, strict)
    for spec in specs:
        yield f"normalize {spec.name}", partial(curate_tables, spark, lake, [spec])
    yield "publish", partial(publish, spark, lake, exams_by_patient(load_date.year))


@contextmanager
def reported_job(name: str) -> Iterator[None]:
    """Log the start of a job, and log and re-raise any failure as a `JobFailedError` naming the job."""
    log.info("Job '%s' starts", name)
    try:
        yield
    except Exception as error:
        log.error("Job '%s' failed: %s", name, error)
        raise JobFailedError(f"Job '{name}' failed: {error}") from error
