"""Data quality and privacy audits of delivered files, raw rows and join keys."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from labstrata.hospital import PATIENT_ID, TABLES
from labstrata.operators.sketches import frequent_values
from labstrata.plans import inputs, outputs
from labstrata.quality import deliveries, identity, keys, privacy, results, rows, sample
from labstrata.quality.formats import expected_formats
from labstrata.sources.replay import daily_path, restore_files
from labstrata.sources.stage import read_deliveries
from labstrata.sources.tables import read_table, write_table
from labstrata.specs import TableSpec


def stage_files_as_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all files in the daily staging directories as dated, numbered lines for the delivery audits.

    This is how `labstrata check` reads its input, and it lets the redelivery audit compare real
    directories. Every recorded delivery is staged, so every line is returned with its delivery date.
    """
    stage_dir = inputs.create_lake(spark).stage
    restore_files(inputs.stage_lines(spark, data_dir), daily_path(), stage_dir)
    return read_deliveries(spark, stage_dir, inputs.AS_OF_DATE)


def stage_file_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which table each delivered file loads into, if any, and where the file is archived.

    A misnamed file can otherwise be skipped unnoticed. Returns one row per file name and delivery
    date with the `action`, target table, history directory, record count and size in bytes.
    """
    return deliveries.file_routing(inputs.stage_lines(spark, data_dir))


def archive_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each uploaded archive's contents and flag corrupt or duplicate uploads.

    A duplicate upload would load its rows twice, and a truncated one would load none. `repeat_of`
    is the first byte-identical upload. Corrupt archives have no member counts.
    """
    return deliveries.archive_inventory(inputs.source_zips(spark, data_dir))


def stage_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift in delivered file headers: missing, extra and reordered columns.

    Columns are matched by name, so a column renamed at the source silently loads as null. Returns one
    row per delivered patients or exams file, listing its differences from the table schema.
    """
    return deliveries.header_drift(inputs.stage_lines(spark, data_dir), TABLES)


def stage_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the lines that a permissive load would pad, truncate or mistake for data.

    Each row includes the file, line number, `problem`, and expected and actual field counts, so
    the sender can fix it.
    """
    path = f"{inputs.create_lake(spark).control}/quarantine"
    write_table(deliveries.malformed_lines(inputs.stage_lines(spark, data_dir)), path)
    return read_table(spark, path)


def redelivered_file_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each redelivered file against the previous delivery with the same name.

    Lines are compared regardless of order and counted as kept, added or removed. An `unchanged`
    delivery did not need to be loaded.
    """
    return deliveries.redelivery_changes(inputs.stage_lines(spark, data_dir))


def reject_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected rows in each table by combination of missing required fields.

    This helps prioritize fixes with senders. `share` is relative to all of the table's raw rows, and
    the first and last load show whether the problem is ongoing.
    """
    return _audit_each_table(spark, data_dir, rows.reject_reasons)


def load_quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each load's row failure rate, with an alert if it exceeds twice the baseline.

    The baseline pools the table's four preceding loads, so a faulty export is flagged on the day it
    arrives.
    """
    return _audit_each_table(spark, data_dir, rows.load_quality)


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw string column: null count, distinct count, and longest and most frequent value.

    The statistics are exact and computed before cleaning, as a basis for writing data quality rules.
    """
    return _audit_each_table(
        spark, data_dir, lambda raw_df, spec: rows.column_profile(raw_df, spec.columns)
    )


def format_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find malformed IDs, dates and codes that pass the required-field checks.

    Returns one row per table, column and invalid value with its row count and first load. A
    collection date later than its load date also counts as a violation.
    """
    formats = expected_formats(inputs.AS_OF_DATE.year)
    return _audit_each_table(
        spark,
        data_dir,
        lambda raw_df, spec: rows.format_violations(raw_df, formats[spec.name]),
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that make up at least 1% of an exam column, such as placeholder patient IDs.

    Such values skew joins and statistics. Counts come from sketches, so `estimated_rows` may be
    off by up to 0.1% of `total_rows`.
    """
    columns = [PATIENT_ID, "de_origem", "de_exame", "de_analito", "de_resultado"]
    return frequent_values(inputs.raw_exams(spark, data_dir), columns)


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each load's exam row counts across the raw, curated and service layers.

    Each raw row is failed, unmatched or matched. `service_rows` and `extract_rows` count the rows
    that the matched ones produce, so any other difference between the layers indicates data loss.
    """
    return keys.layer_reconciliation(*_read_raw_tables(spark, data_dir))


def orphan_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the patient IDs whose valid exams are dropped by the service join, with the reason.

    The patient was rejected, has an ID that differs in case or padding, or was never delivered.
    Each cause needs a different fix.
    """
    return keys.orphan_exams(*_read_raw_tables(spark, data_dir))


def reattach_orphan_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exams that the service join drops due to ID formatting, with the corrected patient ID.

    Joining them to the patients recovers the service rows lost for that reason.
    `delivered_id` preserves the original ID.
    """
    return identity.reattached_exams(
        inputs.patients(spark, data_dir), inputs.exams(spark, data_dir)
    )


def patients_without_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid patients who are missing from the service table because they have no valid exam.

    `failed_exam_rows` distinguishes patients whose exams were all rejected from those with no exams.
    """
    return keys.patients_without_exams(*_read_raw_tables(spark, data_dir))


def patient_key_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate patient IDs and the extra service rows that each causes through join fan-out.

    The service join repeats an exam for every matching patient row. `versions` and `states`
    distinguish exact duplicates from real changes.
    """
    return keys.key_fanout(*_read_raw_tables(spark, data_dir))


def rejected_patient_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which rejected patients were fixed by a later load and which are still missing.

    An ID is `open` if it has no valid row, `recovered` if its first valid row arrived after its first
    rejected one, and `already_valid` otherwise.
    """
    return keys.rejected_recovery(inputs.raw_patients(spark, data_dir))


def result_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the text results, the spelling variants that cleaning merges, and which count as qualitative.

    Returns one row per cleaned result without digits. Those that are not `qualitative`, such as `ausência`,
    are missed by the report.
    """
    return results.result_vocabulary(inputs.raw_exams(spark, data_dir))


def arrival_lag_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ingestion lag of each origin's results.

    Lag is the number of days from collection to load; more than seven counts as late. The exact
    median, 95th percentile and maximum show how long recent figures should be treated as incomplete.
    """
    return results.arrival_lag(inputs.exams(spark, data_dir))


def unit_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find analytes reported in multiple units and check whether their values differ in scale.

    `scale_ratio` compares a unit's median with that of the analyte's most common unit. A ratio far
    from 1 means their values must not be pooled.
    """
    return results.unit_conflicts(inputs.uncleaned_exams(spark, data_dir))


def linked_patient_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link IDs that belong to the same person, by spelling or transitively through identical panels.

    Such a person is overcounted in every statistic. Each linked ID is mapped to the person's
    smallest ID. Panels need at least six results, since smaller ones can match by chance.
    """
    return identity.linked_patient_ids(inputs.exams(spark, data_dir))


def analyte_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each analyte name to a proposed canonical spelling.

    A misspelled name splits an analyte's results. Names are clustered transitively at edit
    distance 1, and the most frequent name in each cluster is canonical.
    """
    return identity.canonicalize_analyte_names(inputs.raw_exams(spark, data_dir))


def masking_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often patients' town, postcode and birth year are masked, per state.

    Analyses by location or age cover only unmasked values, so this shows where they are biased.
    """
    return privacy.masking_coverage(inputs.patients(spark, data_dir))


def small_anonymity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find quasi-identifier groups (sex, birth year and location) with fewer than five patients.

    These patients could be re-identified in published data. Each group also reports the size it
    would have without the postcode, and without both postcode and town.
    """
    return privacy.find_small_groups(inputs.patients(spark, data_dir))


def publish_anonymous_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return k-anonymized patients (k = 5), without IDs and with minimal generalization.

    Postcode, town, exact birth year and state are suppressed in that order. Patients whose group is
    still too small have all attributes suppressed.
    """
    path = inputs.create_lake(spark).service_table("anonymous_patients")
    write_table(privacy.k_anonymize_patients(inputs.patients(spark, data_dir)), path)
    return read_table(spark, path)


def stratified_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a reproducible 10% sample of patients, stratified by state, for manual audit.

    Every valid patient is returned with a `sampled` flag. Sample sizes are rounded up, so even the
    smallest state is audited.
    """
    return sample.sample_patients_for_audit(inputs.patients(spark, data_dir))


def _read_raw_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return inputs.raw_patients(spark, data_dir), inputs.raw_exams(spark, data_dir)


def _audit_each_table(
    spark: SparkSession,
    data_dir: str,
    audit: Callable[[DataFrame, TableSpec], DataFrame],
) -> DataFrame:
    return outputs.union_with_table_name(
        {
            name: audit(inputs.table(spark, data_dir, name), spec)
            for name, spec in TABLES.items()
        }
    )
