"""Test the corpus pipeline on documents designed to exercise every stage."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from labstrata.sources.scratch import materialize
from tests.builders import bag
from tests.llm.corpora import (
    create_documents_df,
    create_documents_table,
    generate_sentence,
    words,
)

BANNER = "Sika mitu lorane popo."
CLEAN, JUNK = range(60), range(60, 80)
BANNER_ONLY, COPY, COPY_BUT_FOR_BANNER, QUOTING = range(80, 84)


def write_tables(output_dir, empty=False):
    rng = random.Random(4)
    bodies = [generate_sentence(rng, 100) for _ in CLEAN]
    question = generate_sentence(rng, 20)
    texts = [f"{BANNER}\n{body}" for body in bodies] + [
        " | ".join(words(rng, 50)) for _ in JUNK
    ]
    texts += [BANNER, texts[1], bodies[2], f"{generate_sentence(rng)} {question}"]
    tables = {
        "documents": create_documents_table(
            texts, source=[f"site {i % 12}" for i in range(len(texts))]
        ),
        "labels": pa.table({"doc_id": range(0, 80, 2), "quality": [1] * 30 + [0] * 10}),
        "benchmark": pa.table({"item_id": [1], "text": [question]}),
    }
    for name, table in tables.items():
        pq.write_table(table[:0] if empty else table, output_dir / f"{name}.parquet")
    return bodies


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("corpus")


def test_each_stage_removes_only_expected_rows_and_preserves_schema(spark, folder):
    bodies = write_tables(folder)
    extra_columns = dict.fromkeys(
        ["score", "predicted", "n_removed", "contaminated", "row"], lit("mine")
    )
    docs_df = spark.read.parquet(str(folder / "documents.parquet")).withColumns(
        extra_columns
    )
    expected_dtypes, remaining_ids = docs_df.dtypes, set(range(84))
    removed_ids_per_stage = [
        JUNK,
        [BANNER_ONLY],
        [COPY, COPY_BUT_FOR_BANNER],
        [QUOTING],
    ]
    for (_, stage), removed_ids in zip(corpus_pipeline.STAGES, removed_ids_per_stage):
        docs_df, remaining_ids = materialize(
            stage(spark, docs_df, str(folder))
        ), remaining_ids - set(removed_ids)
        assert docs_df.dtypes == expected_dtypes and bag(docs_df, "doc_id") == {
            (doc_id,): 1 for doc_id in remaining_ids
        }
    assert bag(docs_df, "text", "n_chars") == {(body, len(body)): 1 for body in bodies}
    mixed_rows = corpus_pipeline.mix(
        spark, docs_df.drop(*extra_columns), str(folder)
    ).collect()
    assert (
        40 < len(mixed_rows) < 80
        and corpus_pipeline.run(spark, str(folder)).collect() == mixed_rows
    )


def create_multi_source_documents(spark, texts, **columns):
    return create_documents_df(
        spark, texts, source=[f"site {i % 12}" for i in range(len(texts))], **columns
    )


def test_deduplicates_text_copied_across_twelve_sources(spark, chance):
    long_text = f"{generate_sentence(chance)}\n\n{generate_sentence(chance)}"
    short_text = generate_sentence(chance, 5)
    bodies = [generate_sentence(chance) for _ in range(12)]
    texts = (
        [long_text] * 12
        + [short_text] * 12
        + [BANNER] * 12
        + [f"{BANNER}\n{body}" for body in bodies]
    )
    docs_df = create_multi_source_documents(
        spark, texts, doc_id=[None, 2, 2, *range(3, 48)]
    )
    stripped_df = materialize(corpus_pipeline.strip_boilerplate(spark, docs_df, ""))
    expected = {
        (doc_id, text, len(text)): 1
        for doc_id, text in [(2, long_text), (12, short_text), *enumerate(bodies, 36)]
    }
    assert bag(stripped_df, "doc_id", "text", "n_chars") == expected
    assert (
        bag(
            corpus_pipeline.keep_one_per_group(spark, stripped_df, ""),
            "doc_id",
            "text",
            "n_chars",
        )
        == expected
    )


def test_preserves_original_when_every_copy_appends_a_line(spark, chance, no_broadcast):
    original = generate_sentence(chance, 100)
    added_lines = [generate_sentence(chance, 8) for _ in range(12)]
    docs_df = create_multi_source_documents(
        spark, [original, *(f"{original}\n{line}" for line in added_lines)]
    )
    stripped_df = corpus_pipeline.strip_boilerplate(spark, docs_df, "")
    assert bag(stripped_df, "doc_id", "text") == dict.fromkeys(
        enumerate([original, *added_lines]), 1
    )


def test_every_stage_handles_nulls_and_duplicate_rows(spark, folder):
    write_tables(folder)
    table = create_documents_table(
        [None, "", "Kalo mitu."] * 2,
        doc_id=[None, 1, 2] * 2,
        lang=[None] * 6,
        source=[None] * 6,
    )
    counts = [
        stage(spark, spark.createDataFrame(table), str(folder)).count()
        for _, stage in corpus_pipeline.STAGES
    ]
    assert counts[:4] == [6, 6, 2, 6] and counts[4] % 2 == 0


def test_empty_input_produces_empty_output(spark, tmp_path):
    write_tables(tmp_path, empty=True)
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
