"""Test every document operator on nulls, duplicates, long texts, column name collisions and empty tables."""

import random
import subprocess
import sys

import pytest
from pyspark import Broadcast
from pyspark.serializers import CloudPickleSerializer
from pyspark.sql.functions import col, lit, nullif, when

from labstrata.llm.boilerplate import remove_boilerplate
from labstrata.llm.decontamination import find_contamination
from labstrata.llm.language import LanguageTagger
from labstrata.llm.licenses import LicenseScanner
from labstrata.llm.mixing import mix_sources
from labstrata.llm.quality import QualityClassifier
from labstrata.llm.simhash import drop_near_duplicates
from labstrata.llm.substrings import remove_repeats
from labstrata.llm.toxicity import ToxicityClassifier
from labstrata.operators.shapes import quoted
from labstrata.sources.scratch import materialize
from tests.builders import bag
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, generate_sentence

# Names that the operators use for intermediate columns, and one that needs quoting.
CONFLICTING_COLUMNS = (
    "id node mask block count key_high key_low fields found repeats positions position line site document "
    "distribution copies rate size draw priority label shard anchor digest row a.b"
).split()


def build_scores_df(df):
    parity = (col("doc_id") % 2).cast("int")
    return df.select(
        "doc_id",
        parity.alias("quality"),
        nullif(parity, lit(0)).alias("toxic"),
        "label",
    )


# Test case name -> (operator, added columns, whether it returns every input row exactly once).
OPERATORS = {
    "near duplicates": (drop_near_duplicates, "", False),
    "languages": (
        lambda df: LanguageTagger.fit(df).identify(df),
        "lang_pred score n_switches",
        True,
    ),
    "contamination": (
        lambda df: find_contamination(
            df, df.filter("doc_id < 9").withColumn("item_id", col("doc_id"))
        ),
        "n_words hits items n_hit contaminated",
        True,
    ),
    "boilerplate": (
        lambda df: remove_boilerplate(df, min_sites=2),
        "n_lines n_removed",
        True,
    ),
    "licences": (lambda df: LicenseScanner.fit(df).scan(df), "findings licenses", True),
    "mixing": (lambda df: mix_sources(df, epochs=2), "copy shuffle_key", False),
    "quality": (
        lambda df: QualityClassifier.fit(df, build_scores_df(df)).score(df),
        "score predicted",
        True,
    ),
    "repeats": (remove_repeats, "n_words removed n_removed", True),
    "toxicity": (
        lambda df: ToxicityClassifier.fit(df, build_scores_df(df)).score(df),
        "score predicted",
        True,
    ),
}


@pytest.fixture(scope="module")
def odd_rows(spark):
    """Return edge-case rows, each duplicated. One text exceeds the chunk size and one is deliberately invalid UTF-8."""
    texts = [
        *EDGE_CASE_TEXTS,
        generate_sentence(random.Random(3), 200_000),
        "one",
        "broken",
    ]
    docs_df = create_documents_df(
        spark,
        texts,
        doc_id=[*range(10), None, 11],
        lang=["aa", None, "bb"] * 4,
        source=[None, "a", "b", ""] * 3,
    )
    text = when(col("doc_id") == 11, lit(b"cut \xe6\x97 off").cast("string")).otherwise(
        col("text")
    )
    return materialize(
        docs_df.union(docs_df).withColumns(
            {"text": text} | dict.fromkeys(CONFLICTING_COLUMNS, lit("mine"))
        )
    )


@pytest.fixture
def executors_lack_the_library(monkeypatch):
    """Verify on teardown that payloads sent to executors can be unpickled without importing labstrata."""
    payloads = []
    original_dumps = CloudPickleSerializer.dumps

    def record_dumps(serializer, value):
        pickled = original_dumps(serializer, value)
        # Large functions are pickled and then broadcast. Skip the handle, which can only be unpickled in a task.
        if not isinstance(value, Broadcast):
            payloads.append(pickled)
        return pickled

    monkeypatch.setattr(CloudPickleSerializer, "dumps", record_dumps)
    yield
    script = (
        "import pickle, sys; sys.modules['labstrata'] = None"
        + "; pickle.load(sys.stdin.buffer)" * len(payloads)
    )
    subprocess.run([sys.executable, "-c", script], input=b"".join(payloads), check=True)


@pytest.mark.usefixtures("executors_lack_the_library")
@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_columns_and_output_schema_on_edge_case_and_empty_input(
    odd_rows, name
):
    operator, added_columns, preserves_rows = OPERATORS[name]
    input_df = odd_rows.withColumns(dict.fromkeys(added_columns.split(), lit(b"stale")))
    result_df = materialize(operator(input_df))
    assert (
        sorted(result_df.columns) == sorted(input_df.columns)
        and "binary" not in dict(result_df.dtypes).values()
    )
    assert set(bag(result_df, *map(quoted, CONFLICTING_COLUMNS))) == {
        ("mine",) * len(CONFLICTING_COLUMNS)
    }
    if preserves_rows:
        assert bag(result_df, "doc_id", "lang", "source") == bag(
            input_df, "doc_id", "lang", "source"
        )
        assert result_df.dropna(subset=added_columns.split()).count() == 24
    empty_result_df = operator(materialize(input_df.limit(0)))
    assert (
        empty_result_df.dtypes == result_df.dtypes and empty_result_df.collect() == []
    )
