"""Tests that compare generic operators with brute-force results on small random inputs with one hot key."""

import random
import re
import statistics
from collections import Counter, defaultdict
from fractions import Fraction
from fractions import Fraction
from itertools import combinations, product
from math import ceil

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from labstrata.operators.components import (
    connected_components,
    build_edges_by_shared_key,
)
from labstrata.operators.joins import fits_broadcast, join_skewed
from labstrata.operators.moments import correlation_matrix, describe_values
from labstrata.operators.ranking import (
    quantile,
    rank_value_counts,
    value_counts,
    with_rank,
)
from labstrata.operators.sampling import mark_stratified_sample
from labstrata.operators.spelling import build_one_edit_edges
from labstrata.operators.trimming import trim_outliers
from labstrata.operators.winners import keep_latest_versions
from labstrata.sources.scratch import materialize
from tests.builders import bag, df_from_columns, get_physical_plan, df_from_rows


@pytest.fixture
def chance():
    return random.Random(1)


def collect_components(components_df):
    nodes_by_component = defaultdict(set)
    for node, component in bag(components_df, "node", "component"):
        nodes_by_component[component].add(node)
    return set(map(frozenset, nodes_by_component.values()))


def brute_force_components(edges):
    component_by_node = {}
    for a, b in edges:
        if a != b:
            merged = frozenset(
                {a, b, *component_by_node.get(a, ()), *component_by_node.get(b, ())}
            )
            component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, no_broadcast, chance, how):
    keys = [0] * 3000 + [None] * 3000 + [chance.randrange(50) for _ in range(500)]
    facts_df = df_from_columns(spark, key=keys, fact=[i % 7 for i in range(len(keys))])
    keys = [0, None, *range(40), *[1] * 3000]
    entities_df = df_from_columns(
        spark, key=pa.array(keys, "int32"), entity=list(range(len(keys)))
    )
    joined_df = join_skewed(facts_df, entities_df, ["key"], how)
    assert bag(joined_df) == bag(facts_df.join(entities_df, "key", how))
    assert "_fact_salt" in get_physical_plan(joined_df)
    assert ("_entity_salt" in get_physical_plan(joined_df)) == (how == "inner")


def test_salted_join_emits_each_pair_once_when_both_sides_are_skewed(
    spark, no_broadcast
):
    facts_df, entities_df = (
        spark.range(2000).select(lit("hot"), "id").toDF("key", name) for name in "ab"
    )
    joined_df = join_skewed(facts_df, entities_df, ["key"])
    assert "_fact_salt" in get_physical_plan(
        joined_df
    ) and "_entity_salt" in get_physical_plan(joined_df)
    assert tuple(joined_df.agg(F.count("*"), F.sum(col("a") * col("b"))).first()) == (
        2000**2,
        1999000**2,
    )


@pytest.mark.parametrize("order", [1, -1], ids=["facts", "entities"])
def test_salted_join_distributes_duplicate_rows_across_partitions(
    spark, no_broadcast, configure, order
):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.shuffle.partitions", "16")
    skewed_df = spark.range(0, 60_000, numPartitions=40).select(
        (col("id") * (col("id") % 2)).alias("id")
    )
    joined_df = join_skewed(*[skewed_df, spark.range(60_000)][::order], ["id"])
    rows_per_partition = bag(joined_df, spark_partition_id())
    assert (
        rows_per_partition.total() == 60_000
        and max(rows_per_partition.values()) < 60_000 / 5
    )


def test_large_highly_compressed_table_is_not_broadcast(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "20k")
    duplicates_df = materialize(
        spark.range(100_000).select(lit(1).alias("id"), lit("copy").alias("text"))
    )
    assert not fits_broadcast(duplicates_df) and fits_broadcast(duplicates_df.limit(10))
    plan = get_physical_plan(join_skewed(spark.range(10), duplicates_df, ["id"]))
    assert "SortMergeJoin" in plan and not re.search("BroadcastHashJoin.*Inner", plan)


def test_keep_latest_versions_retains_all_tied_rows(spark, no_broadcast, chance):
    keys = [
        chance.choice(["hot", None, "", str(chance.randrange(2000))])
        for _ in range(6000)
    ]
    rows = [(key, chance.randrange(4), chance.randrange(3)) for key in keys]
    latest_version_by_key = dict(
        sorted(((key, version) for key, version, _ in rows), key=lambda pair: pair[1])
    )
    latest_df = keep_latest_versions(
        df_from_rows(spark, rows, "key version payload"), ["key"], "version"
    )
    assert bag(latest_df) == Counter(
        row for row in rows if row[1] == latest_version_by_key[row[0]]
    )


def test_quantiles_are_exact_across_orders_of_magnitude(spark, chance):
    groups = {
        "wide": [
            chance.choice([-1, 1]) * 10 ** chance.uniform(-6, 9) for _ in range(999)
        ],
        "ties": [float(chance.randrange(3)) for _ in range(400)],
        None: [5.0],
    }
    probabilities = [Fraction(1, 40), Fraction(1, 2), Fraction(95, 100), Fraction(1)]
    df = df_from_rows(
        spark, [(key, value) for key in groups for value in groups[key]], "key value"
    )
    quantiles_df = (
        rank_value_counts(value_counts(df, ["key"]), ["key"])
        .groupBy("key")
        .agg(*map(quantile, probabilities))
    )
    assert set(bag(quantiles_df)) == {
        (
            key,
            *(
                sorted(values)[ceil(probability * len(values)) - 1]
                for probability in probabilities
            ),
        )
        for key, values in groups.items()
    }


def test_with_rank_assigns_same_rank_to_ties(spark, chance):
    scores = [chance.choice([0.0, round(chance.gauss(0, 50), 1)]) for _ in range(600)]
    expected = Counter(
        (score, 1 + sum(other > score for other in scores)) for score in scores
    )
    assert (
        bag(with_rank(df_from_columns(spark, score=scores), "score", "rank"))
        == expected
    )


def test_stddev_is_numerically_stable_for_large_close_values(spark):
    values = [999_999_999.25, 999_999_999.5, 999_999_999.5, 999_999_999.75]
    stats_df = describe_values(
        value_counts(df_from_columns(spark, key=[0] * 4, value=values), ["key"]),
        ["key"],
    )
    assert stats_df.first().sd_value == pytest.approx(
        statistics.stdev(values), abs=1e-12
    )


def test_correlation_matrix_uses_pairwise_complete_observations(spark, chance):
    subjects = [
        {variable: chance.random() for variable in chance.sample(range(7), 5)}
        | {7: 0.1}
        for _ in range(60)
    ]
    rows = [
        (subject, *observation)
        for subject, values in enumerate(subjects)
        for observation in values.items()
    ]
    matrix_df = correlation_matrix(
        df_from_rows(spark, rows, "subject variable level"), 8, tile_size=2
    )
    expected = {}
    for a, b in combinations(range(8), 2):
        pairs = [
            (values[a], values[b]) for values in subjects if a in values and b in values
        ]
        expected[a, b] = (
            len(pairs),
            None if b == 7 else pytest.approx(statistics.correlation(*zip(*pairs))),
        )
    assert {
        (a, b): (count, correlation) for a, b, count, correlation in bag(matrix_df)
    } == expected


@pytest.mark.parametrize("tail_values", [1, 2, 1000])
def test_trim_outliers_matches_exact_arithmetic_reference(spark, chance, tail_values):
    groups = {
        "tailed": [round(chance.gauss(10, 1), 1) for _ in range(200)]
        + [18.0, -40.0, 900.0],
        "equal": [0.1] * 50,
        "on the limit": [-3.0, 3.0] + [0.0] * 17,
        "on a limit that binary can't hold": [26.9] * 7 + [27.1] * 113 + [27.3] * 7,
        "on the limit far out": [-999999999.999997, -999999999.999991]
        + [-999999999.999994] * 17,
        None: [1.0] * 30 + [2.0],
    }
    expected = Counter()
    for key, values in groups.items():
        passes = 0
        while True:
            exact_values = [Fraction(f"{value:.6f}") for value in values]
            mean, variance = statistics.mean(exact_values), statistics.variance(
                exact_values
            )
            inliers = [
                value
                for value, fraction in zip(values, exact_values)
                if (fraction - mean) ** 2 <= 9 * variance
            ]
            if inliers == values:
                break
            values, passes = inliers, passes + 1
        expected.update(
            (key, value, weight, passes) for value, weight in Counter(values).items()
        )
    df = df_from_rows(
        spark, [(key, value) for key in groups for value in groups[key]], "key value"
    )
    trimmed_df = trim_outliers(
        materialize(value_counts(df, ["key"])), ["key"], 3, tail_values
    )
    assert bag(trimmed_df, "key", "value", "weight", "passes") == expected


def test_connected_components_handles_long_chains_stars_and_random_graphs(
    spark, chance
):
    chain_nodes = chance.sample(range(200), 200)
    edges = [
        *zip(chain_nodes, chain_nodes[1:]),
        *((999, leaf) for leaf in range(300, 500)),
        (5000, 5000),
    ]
    edges += [
        (chance.randrange(1000, 1200), chance.randrange(1000, 1200)) for _ in range(100)
    ]
    assert collect_components(
        connected_components(df_from_rows(spark, edges, "a b"))
    ) == brute_force_components(edges)


def test_shared_key_produces_one_edge_per_node(spark):
    assert (
        build_edges_by_shared_key(
            df_from_columns(spark, node=list(range(500)), key=[0] * 500), ["key"]
        ).count()
        == 500
    )


def test_one_edit_edges_produce_same_components_as_brute_force(spark, chance):
    def is_one_edit_apart(shorter, longer):
        edits = product(range(len(longer)), (0, 1))
        return any(
            shorter[:i] + shorter[i + skip :] == longer[:i] + longer[i + 1 :]
            for i, skip in edits
        )

    texts = sorted(
        {"".join(chance.choices("abç😀", k=chance.randint(4, 6))) for _ in range(150)},
        key=len,
    )
    expected = brute_force_components(
        pair for pair in combinations(texts, 2) if is_one_edit_apart(*pair)
    )
    assert len(expected) > 5
    assert (
        brute_force_components(
            bag(build_one_edit_edges(df_from_columns(spark, node=texts, text=texts)))
        )
        == expected
    )


def test_one_edit_edges_compare_long_strings_without_truncation(spark, chance):
    base_text, *unrelated_texts = (
        "".join(chance.choices("abç", k=5000)) for _ in range(50)
    )
    texts = [base_text, base_text + "x", base_text[:-2] + "yy", *unrelated_texts]
    edges_df = build_one_edit_edges(df_from_rows(spark, enumerate(texts), "node text"))
    assert brute_force_components(bag(edges_df)) == {frozenset({0, 1})}


def test_stratified_sample_has_exact_size_and_is_deterministic_per_seed(spark):
    population_df = df_from_columns(
        spark, key=list(range(2012)), stratum=[*"a" * 2000, *"b" * 11, None]
    )

    def collect_sample(df, seed):
        marked_df = mark_stratified_sample(
            df, "key", ["stratum"], Fraction(1, 10), seed
        )
        return set(bag(marked_df.filter("sampled"), "stratum", "key"))

    sample = collect_sample(population_df, seed=1)
    assert Counter(stratum for stratum, _ in sample) == {"a": 200, "b": 2, None: 1}
    assert 75 < sum(key < 1000 for _, key in sample) < 125
    assert (
        collect_sample(population_df.repartition(5), seed=1)
        == sample
        != collect_sample(population_df, seed=2)
    )
