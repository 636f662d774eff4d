"""Entity resolution for patient ids and analyte names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    length,
    sha2,
    struct,
    trim,
    xxhash64,
)

from labstrata.functions.hashing import fingerprint
from labstrata.functions.text import is_filled, normalize_for_matching
from labstrata.hospital import PATIENT_ID
from labstrata.operators.components import (
    connected_components,
    build_edges_by_shared_key,
)
from labstrata.operators.joins import join_group_aggregates, join_skewed
from labstrata.operators.spelling import build_one_edit_edges
from labstrata.sources.scratch import materialize

# A panel is the set of results of one exam for one patient id (`node`) on one date.
PANEL_KEY = ("node", "dt_coleta", "de_exame")
RESULT_COLUMNS = ("de_analito", "de_resultado")


def linked_patient_ids(exams: DataFrame, min_panel_size: int = 6) -> DataFrame:
    """Map the patient ids in valid exams to a `person_id`, for people with multiple ids.

    Ids are linked if they differ only in case and surrounding spaces, or if they have identical
    result panels for the same exam and date. The `person_id` is the smallest of the linked ids.
    """
    exams = exams.filter(trim(PATIENT_ID) != "").withColumnRenamed(PATIENT_ID, "node")
    normalized_ids = materialize(exams.select("node").distinct()).withColumn(
        "form", normalize_for_matching(col("node"))
    )
    results = exams.dropna(subset="de_analito").select(*PANEL_KEY, *RESULT_COLUMNS)
    candidates = materialize(_candidate_duplicate_panels(results, min_panel_size))
    panels = _panel_digests(join_skewed(results, candidates, PANEL_KEY)).filter(
        col("size") >= min_panel_size
    )
    edges = build_edges_by_shared_key(normalized_ids, ["form"]).unionByName(
        build_edges_by_shared_key(panels, ["dt_coleta", "de_exame", "size", "digest"])
    )
    components = connected_components(edges)
    people = components.groupBy("component").agg(
        F.min("node").alias("person_id"), count("*").alias("id_count")
    )
    return join_group_aggregates(components, people, ["component"]).select(
        col("node").alias(PATIENT_ID), "person_id", "id_count"
    )


def reattached_exams(patients: DataFrame, exams: DataFrame) -> DataFrame:
    """Return valid exams whose id matches a patient only when case and surrounding spaces are ignored.

    The id is replaced with the patient's for the service join, and the original is preserved as
    `delivered_id`. Ambiguous ids that match multiple patients are skipped.
    """
    normalized_id = normalize_for_matching(col(PATIENT_ID))
    unambiguous_ids = (
        patients.select(PATIENT_ID)
        .distinct()
        .groupBy(normalized_id.alias("form"))
        .agg(F.min(PATIENT_ID).alias("patient"), count("*").alias("spellings"))
        .filter((col("spellings") == 1) & (col("form") != ""))
    )
    delivered_ids = (
        exams.select(PATIENT_ID).distinct().withColumn("form", normalized_id)
    )
    id_corrections = delivered_ids.join(unambiguous_ids, "form").filter(
        col(PATIENT_ID) != col("patient")
    )
    return join_skewed(
        exams, materialize(id_corrections.select(PATIENT_ID, "patient")), [PATIENT_ID]
    ).select(
        col("patient").alias(PATIENT_ID),
        col(PATIENT_ID).alias("delivered_id"),
        *exams.drop(PATIENT_ID).columns,
    )


def canonicalize_analyte_names(raw_exams: DataFrame, min_length: int = 6) -> DataFrame:
    """Map each analyte name to the most frequent spelling in its cluster.

    Names are linked if they differ only in case and surrounding spaces, or if they have at least
    `min_length` characters and an edit distance of one. Shorter names are not fuzzy-matched because
    a single letter can distinguish different analytes.
    """
    name_counts = materialize(
        raw_exams.filter(is_filled(col("de_analito")))
        .groupBy("de_analito")
        .agg(count("*").alias("row_count"))
        .withColumn("text", normalize_for_matching(col("de_analito")))
        .withColumn("node", sha2("text", 256))
    )
    fuzzy_candidates = (
        name_counts.select("node", "text")
        .filter(length("text") >= min_length)
        .distinct()
    )
    clustered = join_group_aggregates(
        name_counts,
        connected_components(build_one_edit_edges(fuzzy_candidates)),
        ["node"],
        "left",
    )
    clustered = clustered.withColumn("component", coalesce("component", "node"))
    most_frequent_name = F.min(struct(-col("row_count"), "de_analito"))["de_analito"]
    canonical_names = clustered.groupBy("component").agg(
        most_frequent_name.alias("standard_name"), count("*").alias("group_size")
    )
    return join_group_aggregates(clustered, canonical_names, ["component"]).drop(
        "node", "text", "component"
    )


def _candidate_duplicate_panels(results: DataFrame, min_size: int) -> DataFrame:
    """Return the keys of panels that may be duplicates and have at least `min_size` results.

    False positives are possible, but false negatives are not: identical panels have the same min and
    max hash. Duplicate rows affect neither, so each panel can be aggregated map-side, avoiding the
    full shuffle that a distinct would require.
    """
    row_hash = xxhash64("dt_coleta", "de_exame", *RESULT_COLUMNS)
    signatures = materialize(
        results.groupBy(*PANEL_KEY)
        .agg(
            xxhash64(F.min(row_hash), F.max(row_hash)).alias("outline"),
            count("*").alias("rows"),
        )
        .filter(col("rows") >= min_size)
    )
    duplicate_signatures = (
        signatures.groupBy("outline").count().filter(col("count") > 1)
    )
    return join_group_aggregates(
        signatures, duplicate_signatures, ["outline"], "left_semi"
    ).select(*PANEL_KEY)


def _panel_digests(results: DataFrame) -> DataFrame:
    """Compute each panel's size and order-independent 128-bit digest without collecting it into one row."""
    digest = struct(*map(bit_xor, fingerprint(*RESULT_COLUMNS).values()))
    return (
        results.distinct()
        .groupBy(*PANEL_KEY)
        .agg(count("*").alias("size"), digest.alias("digest"))
    )
