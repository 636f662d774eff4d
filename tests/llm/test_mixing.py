"""Test source mixing against a reference Poisson distribution."""

import math
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length, lit

from labstrata.llm.frames import uniform
from labstrata.llm.mixing import mix_sources, compute_sampling_rates
from tests.llm.corpora import create_documents_df

SOURCES = (
    ["large"] * 3000 + ["small"] * 500 + [None] * 497 + ["unlisted", "tiny", "tiny"]
)


@pytest.fixture(scope="module")
def corpus(spark):
    return create_documents_df(spark, ["text"] * len(SOURCES), source=SOURCES)


def poisson_quantile(probability, rate):
    count, cdf = -1, 0.0
    while cdf <= probability:
        count += 1
        cdf += math.exp(count * math.log(rate) - rate - math.lgamma(count + 1))
    return count


def test_copy_count_matches_poisson_quantile_of_document_hash(corpus, no_broadcast):
    weights = {"large": 1, "small": 2, None: 1, "tiny": 4, "absent": 9}
    rates = {
        "large": 1000 / 3000,
        "small": 2000 / 500,
        None: 1000 / 497,
        "tiny": 4000 / 2,
    }
    draws = corpus.select(
        "doc_id", "source", uniform(lit(5), "doc_id", "source")
    ).collect()
    counts = {
        doc_id: poisson_quantile(draw, rates[source])
        for doc_id, source, draw in draws
        if source in rates
    }
    mixed_rows = mix_sources(corpus, weights, epochs=2, seed=5).collect()
    expected = [
        (doc_id, copy) for doc_id in sorted(counts) for copy in range(counts[doc_id])
    ]
    assert sorted((row.doc_id, row.copy) for row in mixed_rows) == expected
    source_counts = Counter(row.source for row in mixed_rows)
    assert source_counts == pytest.approx(
        {"large": 1000, "small": 2000, None: 1000, "tiny": 4000}, rel=0.1
    )


def test_global_shuffle_order_depends_on_seed_not_partitioning(corpus):
    def collect_order(df, seed):
        return [(row.doc_id, row.copy) for row in mix_sources(df, seed=seed).collect()]

    shuffled = collect_order(corpus, 1)
    assert (
        shuffled == collect_order(corpus.repartition(7), 1) != collect_order(corpus, 2)
    )
    n_ascending = sum(
        previous < current for previous, current in zip(shuffled, shuffled[1:])
    )
    assert n_ascending / len(shuffled) == pytest.approx(0.5, abs=0.03)


def test_output_files_are_balanced_and_sorted_by_shuffle_key(
    corpus, tmp_path, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    mix_sources(corpus).write.parquet(str(tmp_path / "mixture"))
    keys_per_file = [
        pq.read_table(path)["shuffle_key"].to_pylist()
        for path in sorted(tmp_path.glob("mixture/*.parquet"))
    ]
    keys = [key for file_keys in keys_per_file for key in file_keys]
    assert keys == sorted(keys) and list(map(len, keys_per_file)) == pytest.approx(
        [1000] * 4, rel=0.15
    )


def test_documents_with_null_ids_are_sampled_and_shuffled_independently(spark):
    texts = [f"text {i}" for i in range(2000)]
    mixed_rows = mix_sources(
        create_documents_df(spark, texts, doc_id=[None] * len(texts))
    ).collect()
    assert (
        len({row.shuffle_key for row in mixed_rows})
        == len(mixed_rows)
        == pytest.approx(2000, rel=0.1)
    )
    assert len({row.text for row in mixed_rows}) == pytest.approx(
        2000 * (1 - math.exp(-1)), rel=0.1
    )


def test_default_shares_are_proportional_to_sqrt_of_source_size(spark):
    docs_df = create_documents_df(
        spark, ["x" * 90, "x" * 10, None, ""], source=["a", "b", "b", "empty"]
    )
    rates = {
        row.source: (row.share, row.rate)
        for row in compute_sampling_rates(docs_df, size=length("text")).collect()
    }
    assert rates == {
        "a": pytest.approx((0.75, 75 / 90)),
        "b": pytest.approx((0.25, 2.5)),
        "empty": (0, 0),
    }


def test_empty_or_zero_weights_return_no_rows(corpus):
    assert (
        mix_sources(corpus, {}).isEmpty()
        and mix_sources(corpus, {"large": 0}).isEmpty()
    )


@pytest.mark.parametrize("weight", [-1, math.inf, math.nan])
def test_rejects_negative_or_non_finite_weights(corpus, weight):
    with pytest.raises(ValueError, match="finite"):
        mix_sources(corpus, {"large": weight})
