"""Build a shuffled training mixture from raw documents in five stages.

Each stage takes the session, the previous stage's output, and the data directory, which contains
`documents`, `labels` and `benchmark`. Every stage except the last preserves its input columns.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    array_join,
    col,
    isnotnull,
    isnull,
    length,
    lit,
    min_by,
    regexp_count,
    split,
    struct,
    when,
)

from labstrata.llm.boilerplate import remove_boilerplate
from labstrata.llm.decontamination import find_contamination
from labstrata.llm.frames import hash_key_columns, settle
from labstrata.llm.mixing import mix_sources
from labstrata.llm.quality import QualityClassifier
from labstrata.llm.simhash import drop_near_duplicates
from labstrata.plans.inputs import table
from labstrata.sources.scratch import release_materialized

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

# A text with at least this many words counts as a standalone document, even if many others embed it.
FULL_LENGTH_WORDS = 50


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop the documents it rejects."""
    classifier = QualityClassifier.fit(docs, table(spark, sf_dir, "labels"))
    return (
        classifier.score(_pack_rows(docs, "text"))
        .filter(col("predicted") == 1)
        .select("row.*")
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources without losing fully duplicated documents.

    For each distinct text that would become blank, the document with the lowest ID is kept unchanged,
    unless it contains only banners.
    """
    cleaned = remove_boilerplate(_pack_rows(docs, "doc_id", "source", "text"))
    cleaned_row = (
        col("row")
        .withField("text", col("text"))
        .withField("n_chars", length("text").cast("long"))
    )
    has_text = (col("n_removed") == 0) | col("text").rlike(r"\S")
    removed_lines = array_except(split("row.text", "\n"), split("text", "\n"))
    flagged = settle(
        cleaned.select(
            when(has_text, cleaned_row).otherwise(col("row")).alias("row"),
            has_text.alias("has_text"),
            when(
                has_text & (col("n_removed") > 0), array_join(removed_lines, "\n")
            ).alias("cut"),
        )
    )
    removed_fragments = flagged.filter(isnotnull("cut")).select(
        "row.doc_id", "row.source", col("cut").alias("text")
    )
    originals = _deduplicate_by_content(
        flagged.filter(~col("has_text")), removed_fragments
    )
    return (
        flagged.filter("has_text").select("row").unionByName(originals).select("row.*")
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark."""
    flagged = find_contamination(
        _pack_rows(docs, "text"), table(spark, sf_dir, "benchmark")
    )
    return flagged.filter(~col("contaminated")).select("row.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its character count."""
    return mix_sources(docs, size=length("text"))


STAGES: list[tuple[str, Stage]] = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", keep_one_per_group),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing intermediate results as Parquet."""
    docs = table(spark, sf_dir, "documents")
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    for stage in upstream_stages:
        stage_output = settle(stage(spark, docs, sf_dir))
        release_materialized(docs)
        docs = stage_output
    return final_stage(spark, docs, sf_dir)


def _pack_rows(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select `input_cols` plus a full `row` struct, so operator output can't overwrite the caller's columns."""
    return docs.select(*input_cols, struct("*").alias("row"))


def _deduplicate_by_content(
    emptied_docs: DataFrame, removed_fragments: DataFrame
) -> DataFrame:
    """Return the `row` with the lowest ID (nulls last) per distinct text, excluding banner-only texts.

    A banner is a line that is boilerplate within `removed_fragments` alone, the lines removed from
    documents with other text. Whole-document duplicates can't create a banner, so short duplicated
    texts are kept too.
    """
    sort_key = struct(isnull("row.doc_id"), "row.doc_id", "row.source")
    deduplicated = settle(
        emptied_docs.groupBy(*hash_key_columns("row.text")).agg(
            min_by("row", sort_key).alias("row")
        )
    )
    # Omit the source so these texts are cleaned without adding to the per-line source counts.
    candidates = deduplicated.select("row.doc_id", "row.text", "row")
    cleaned = remove_boilerplate(
        removed_fragments.unionByName(candidates, allowMissingColumns=True)
    ).filter(isnotnull("row"))
    is_full_length = regexp_count("row.text", lit(r"\S+")) >= FULL_LENGTH_WORDS
    return cleaned.filter(is_full_length | col("text").rlike(r"\S")).select("row")


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Prepare a training mixture from raw documents."
    )
    parser.add_argument(
        "data", help="the folder that holds documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the mixture")
    args = parser.parse_args()
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    run(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
