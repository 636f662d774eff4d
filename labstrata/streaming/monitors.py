"""Service-layer metrics that are updated incrementally as exams arrive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_max,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    datediff,
    element_at,
    get,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    window,
)

from labstrata.clinical.observations import (
    COLLECTION_DATE,
    filter_dated_exams,
    filter_qualitative_exams,
    filter_conclusive_virus_tests,
)
from labstrata.functions.dates import parse_day, utc_day, utc_midnight
from labstrata.hospital import EXAMS, PATIENT_ID, PATIENTS, STATE_EXTRACT
from labstrata.lake.config import LakeConfig
from labstrata.lake.merge import patient_shard
from labstrata.sources.stored import StoredTable
from labstrata.sources.tables import read_table
from labstrata.specs import LOAD_DATE
from labstrata.streaming.inbox import Inbox
from labstrata.streaming.runner import append_to_service, handle_batches, handle_updates

QUALITATIVE_COUNTS_TABLE = "qualitative_counts"
WEEKLY_VOLUME_TABLE = "weekly_volume"
UNTIMELY_EXAMS_TABLE = "untimely_exams"
TEST_STATUS_TABLE = "patient_test_status"


def count_qualitative(spark: SparkSession, inbox: Inbox, lake: LakeConfig) -> None:
    """Update the running count of qualitative results per analyte for curated patients in the state extract."""

    def merge_counts(existing_df: DataFrame, batch: DataFrame) -> DataFrame:
        return (
            existing_df.unionByName(batch)
            .groupBy("de_analito")
            .agg(
                F.sum("record_count").alias("record_count"),
                F.max("last_load").alias("last_load"),
            )
        )

    def process_batch(exams: DataFrame, name: str) -> None:
        patient_counts = (
            read_table(exams.sparkSession, lake.curated_table(PATIENTS.name))
            .filter(col(STATE_EXTRACT.column) == STATE_EXTRACT.value)
            .groupBy(PATIENT_ID)
            .count()
        )
        result_counts = (
            exams.groupBy(PATIENT_ID, "de_analito")
            .agg(count("*").alias("results"), F.max(LOAD_DATE).alias("last_load"))
            .join(patient_counts, PATIENT_ID)
            .select(
                "de_analito",
                (col("results") * col("count")).alias("record_count"),
                "last_load",
            )
        )
        StoredTable(lake.service_table(QUALITATIVE_COUNTS_TABLE)).merge(
            result_counts, merge_counts, name
        )

    handle_batches(
        filter_qualitative_exams(inbox.valid_rows(spark, EXAMS)),
        lake,
        QUALITATIVE_COUNTS_TABLE,
        process_batch,
    )


def count_weekly_volume(
    spark: SparkSession, inbox: Inbox, lake: LakeConfig, max_lag_days: int = 28
) -> None:
    """Append result and distinct patient counts per origin for each closed collection week.

    Loads must arrive in order. Exams that are undated, dated after their load or loaded too late
    are quarantined before the watermark is applied, so a far-future date can't close windows early
    and no on-time row is ever dropped. Pre-aggregating by patient makes the distinct count exact.
    """
    exams = inbox.valid_rows(spark, EXAMS, in_load_order=True)
    collection_date = parse_day(col("dt_coleta"))
    on_time = coalesce(
        datediff(LOAD_DATE, collection_date).between(0, max_lag_days), lit(False)
    )
    on_time_df = exams.filter(on_time).select(
        "de_origem", PATIENT_ID, utc_midnight(collection_date).alias("collected")
    )
    # Windows are aligned to the epoch (1970-01-01), so a four-day offset starts them on Monday.
    weekly_counts = (
        inbox.with_watermark(on_time_df, "collected", delay_days=max_lag_days + 1)
        .groupBy(
            window("collected", "7 days", startTime="4 days"), "de_origem", PATIENT_ID
        )
        .count()
        .groupBy("window", "de_origem")
        .agg(F.sum("count").alias("results"), count("*").alias("patients"))
        .select(
            "de_origem",
            utc_day(col("window.start")).alias("week_start"),
            "results",
            "patients",
        )
    )
    append_to_service(
        {
            WEEKLY_VOLUME_TABLE: weekly_counts,
            UNTIMELY_EXAMS_TABLE: exams.filter(~on_time),
        },
        lake,
    )


def patient_status_table(lake: LakeConfig) -> StoredTable:
    """Return the patient status table maintained by `track_test_status`."""
    return StoredTable(lake.service_table(TEST_STATUS_TABLE), shard=patient_shard)


def track_test_status(spark: SparkSession, inbox: Inbox, lake: LakeConfig) -> None:
    """Upsert the virus-test status of each patient with a new test.

    A late-arriving test can split an earlier run of the same status, so each patient's state is the
    full set of their test dates. Its size is bounded by the number of calendar days, and partial
    aggregation builds these sets before the shuffle.
    """
    test_dates_df = (
        filter_dated_exams(
            filter_conclusive_virus_tests(inbox.valid_rows(spark, EXAMS))
        )
        .groupBy(PATIENT_ID)
        .agg(
            collect_set(COLLECTION_DATE).alias("days"),
            collect_set(when(col("positive"), col(COLLECTION_DATE))).alias(
                "positive_days"
            ),
        )
    )

    def process_batch(updates_df: DataFrame, name: str) -> None:
        patient_status_table(lake).upsert(
            _compute_test_status(updates_df), [PATIENT_ID], name
        )

    handle_updates(test_dates_df, lake, TEST_STATUS_TABLE, process_batch)


def _compute_test_status(test_dates_df: DataFrame) -> DataFrame:
    def tag_with_status(days: Column, status: str) -> Column:
        return transform(
            days, lambda day: struct(day.alias("day"), lit(status).alias("status"))
        )

    positives = tag_with_status(col("positive_days"), "positive")
    negatives = tag_with_status(array_except("days", "positive_days"), "negative")
    run_starts = F.filter(
        "timeline",
        lambda test, index: ~test["status"].eqNullSafe(
            get("timeline", index - 1)["status"]
        ),
    )
    current_run = element_at("run_starts", -1)
    return (
        test_dates_df.withColumn("timeline", sort_array(concat(positives, negatives)))
        .withColumn("run_starts", run_starts)
        .select(
            PATIENT_ID,
            current_run["status"].alias("status"),
            current_run["day"].alias("status_since"),
            array_max("days").alias("last_tested"),
            size("days").cast("bigint").alias("test_days"),
            (size("run_starts") - 1).cast("bigint").alias("status_changes"),
        )
    )
