"""Predefined corpus queries. Each applies one operator to the full tables in a data directory.

documents    doc_id, text, lang, source, n_chars
labels       doc_id, quality, toxic; for a subset of the documents
benchmark    item_id, text
embeddings   vec_id, embedding
"""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_size,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    struct,
    transform,
    trim,
)

from labstrata.llm.boilerplate import remove_boilerplate
from labstrata.llm.decontamination import find_contamination
from labstrata.llm.hamming_search import find_nearest_codes, encode_sign_bits
from labstrata.llm.language import LanguageTagger
from labstrata.llm.licenses import LicenseScanner
from labstrata.llm.mixing import mix_sources
from labstrata.llm.quality import QualityClassifier
from labstrata.llm.simhash import near_duplicate_groups
from labstrata.llm.substrings import remove_repeats
from labstrata.llm.toxicity import ToxicityClassifier
from labstrata.plans.inputs import table

NEIGHBORS = 10
QUERY_SAMPLING_INTERVAL = 50


def get_reference_sql(name: str) -> str:
    """Return the DuckDB reference SQL for the named query."""
    return Path(__file__).with_name(f"{name}.sql").read_text("utf-8")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash in hexadecimal, and the least doc_id among its near duplicates."""
    groups = near_duplicate_groups(table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language, training on `lang` with one of five folds held out."""
    documents = table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(0, of=5)
    )
    tagger = LanguageTagger.fit(documents.filter(~col("held_out")))
    return tagger.identify(documents).select(
        "doc_id", "held_out", "lang_pred", "score", "n_switches"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words overlapping the benchmark and a digest of the matched items."""
    contamination = find_contamination(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more sources from each document."""
    cleaned = remove_boilerplate(table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_removed", "text")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licence families, comma-separated, and its top-ranked finding."""
    documents = table(spark, data_dir, "documents")
    rank_fields = ["confirmed", "probability", "similarity", "family", "paragraph"]
    rank_keys = transform(
        "findings",
        lambda finding: struct(*(finding[name].alias(name) for name in rank_fields)),
    )
    return (
        LicenseScanner.fit(documents)
        .scan(documents)
        .withColumn("best", array_max(rank_keys))
        .select(
            "doc_id",
            array_join("licenses", ",").alias("licenses"),
            size("findings").cast("long").alias("n_findings"),
            *(
                f"best.{name}"
                for name in ("family", "paragraph", "probability", "similarity")
            ),
            (size("licenses") > 0).alias("confirmed"),
        )
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one shuffled epoch, with each source's character share proportional to the square root of its size."""
    return mix_sources(table(spark, data_dir, "documents"), size=length("text"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of high quality, training on labels outside the held-out fold."""
    documents = table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    classifier = QualityClassifier.fit(
        documents, table(spark, data_dir, "labels").filter(~held_out)
    )
    return classifier.score(documents).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words duplicated from earlier documents and a digest of the remaining text."""
    normalized_text = trim(regexp_replace("text", r"[\t-\r]\s*| \s+", " "))
    digest = sha2(coalesce(normalized_text, lit("")), 256)
    deduplicated = remove_repeats(table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, training on labels outside the held-out fold."""
    documents = table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    classifier = ToxicityClassifier.fit(
        documents, table(spark, data_dir, "labels").filter(~held_out)
    )
    return classifier.score(documents).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of every fiftieth vec_id by Hamming distance between sign bits."""
    embeddings = table(spark, data_dir, "embeddings")
    num_bits = embeddings.agg(F.max(array_size("embedding"))).first()[0] or 1
    codes = embeddings.select(
        col("vec_id").alias("id"), encode_sign_bits("embedding", num_bits).alias("code")
    )
    return find_nearest_codes(
        codes.filter(col("id") % QUERY_SAMPLING_INTERVAL == 0),
        codes,
        NEIGHBORS,
        num_bits,
    )


def _in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % of == fold
