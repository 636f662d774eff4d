"""Tests that approximate aggregates and samples stay within their stated error bounds."""

from collections import Counter
from math import ceil, floor

from pyspark.sql.functions import col, lit, when

from labstrata.clinical.workload import combine_summaries, monthly_summaries
from labstrata.operators.sketches import frequent_values
from labstrata.plans.analyses.queries import (
    approx_distinct_patients,
    approx_result_quantiles,
)
from labstrata.plans.audits.queries import (
    approx_frequent_values,
    stratified_review_sample,
)
from tests.builders import bag
from tests.comparison import select


def test_approx_distinct_patients_is_within_five_percent(spark, data_dir):
    exact = select(
        data_dir,
        """SELECT
            ['origin_month', 'origin', 'month', 'all'][grouping(de_origem, month_start) + 1],
            de_origem, month_start, count(*), count(DISTINCT id_paciente)
        FROM (SELECT *, date_trunc('month', collected_on)::DATE AS month_start FROM dated_exams)
        GROUP BY CUBE (de_origem, month_start)""",
    )
    estimates = {
        row[:-1]: row[-1] for row in bag(approx_distinct_patients(spark, data_dir))
    }
    assert len(estimates) == len(exact)
    for *group_key, patient_count in exact:
        assert abs(estimates[tuple(group_key)] - patient_count) <= max(
            2, 0.05 * patient_count
        )


def test_monthly_sketches_have_bounded_size_and_deduplicate_patients_across_months(
    spark,
):
    exams_df = spark.range(400_000).select(
        (col("id") % 200_000).cast("string").alias("id_paciente"),
        when(col("id") < 250_000, "2024-01-15")
        .otherwise("15/02/2024")
        .alias("dt_coleta"),
        lit("WARD").alias("de_origem"),
    )
    summaries_df = monthly_summaries(exams_df)
    assert max(len(sketch) for (sketch,) in bag(summaries_df, "sketch")) < 17_000
    grand_total = combine_summaries(summaries_df).filter("group_level = 'all'").first()
    assert (
        grand_total.results == 400_000 and abs(grand_total.patients - 200_000) < 10_000
    )


def test_approx_quantiles_are_within_one_percent_rank_error(spark, data_dir):
    exact = select(
        data_dir,
        "SELECT dt_carga, de_analito, de_unidade, list_sort(list(value)) FROM measurements GROUP BY ALL",
    )
    actual = {row[:3]: row[3:] for row in bag(approx_result_quantiles(spark, data_dir))}
    assert len(actual) == len(exact)
    for *series_key, values in exact:
        count, *estimates = actual[tuple(series_key)]
        assert count == len(values) and estimates == sorted(estimates)
        for probability, estimate in zip((0.05, 0.5, 0.95), estimates):
            min_rank = max(floor((probability - 0.01) * count), 1)
            max_rank = ceil((probability + 0.01) * count)
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_approx_frequent_values_includes_heavy_hitters_and_excludes_rare_values(
    spark, data_dir
):
    [(total_rows,)] = select(data_dir, "SELECT count(*) FROM exames")
    counts = select(
        data_dir,
        """SELECT name, value, count(*)
        FROM (UNPIVOT exames ON id_paciente, de_origem, de_exame, de_analito, de_resultado) GROUP BY ALL""",
    )
    exact = {(column, value): count for column, value, count in counts}
    actual = {row[:2]: row[2:] for row in bag(approx_frequent_values(spark, data_dir))}
    assert {key for key, count in exact.items() if count >= 0.01 * total_rows} <= set(
        actual
    )
    for key, (estimate, reported_total) in actual.items():
        assert reported_total == total_rows and exact[key] >= 0.005 * total_rows
        assert abs(estimate - exact[key]) <= 0.0025 * total_rows


def test_frequent_values_detects_value_at_threshold_in_high_cardinality_column(spark):
    row_id = col("id")
    value = when(row_id % 100 == 0, "").when(row_id % 3 > 0, row_id.cast("string"))
    [actual] = frequent_values(
        spark.range(0, 300_000, 1, 5).select(value.alias("text")), ["text"]
    ).collect()
    assert actual.frequent_value == "" and abs(actual.estimated_rows - 3000) <= 300


def test_stratified_review_sample_selects_ten_percent_per_state(spark, data_dir):
    patient_states = select(
        data_dir,
        "SELECT id_paciente, min(nullif(cd_uf, '')) FROM valid_patients GROUP BY ALL",
    )
    stratum_sizes = Counter(state for _, state in patient_states)
    rows = list(bag(stratified_review_sample(spark, data_dir)).elements())
    assert Counter(row[:3] for row in rows) == Counter(
        (*row, stratum_sizes[row[1]]) for row in patient_states
    )
    sample_sizes = Counter(state for _, state, _, sampled in rows if sampled)
    assert sample_sizes == {
        state: ceil(size / 10) for state, size in stratum_sizes.items()
    }
