"""Counts of qualitative results."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    grouping,
    row_number,
    when,
)

from labstrata.clinical.observations import filter_qualitative_exams
from labstrata.functions.text import empty_to_null
from labstrata.hospital import PATIENT_ID
from labstrata.operators.joins import join_group_aggregates


def counts_by_area(patients: DataFrame, exams: DataFrame) -> DataFrame:
    """Count qualitative service rows and patients for each analyte by state, by country and overall.

    Both sides are pre-aggregated per patient; the product of their counts is the joined row count.
    """
    result_counts = (
        filter_qualitative_exams(exams)
        .groupBy(PATIENT_ID, "de_analito")
        .agg(count("*").alias("results"))
    )
    location_counts = patients.groupBy(
        PATIENT_ID, "cd_pais", empty_to_null(col("cd_uf")).alias("cd_uf")
    ).count()
    group_cols = ["de_analito", "cd_pais", "cd_uf"]
    area_level = (
        when(grouping("cd_pais") == 1, "all")
        .when(grouping("cd_uf") == 1, "country")
        .otherwise("state")
    )
    return (
        result_counts.join(location_counts, PATIENT_ID)
        .groupingSets([group_cols, group_cols[:2], group_cols[:1]], *group_cols)
        .agg(
            area_level.alias("area_level"),
            F.sum(col("results") * col("count")).alias("record_count"),
            count_distinct(PATIENT_ID).alias("patients"),
        )
        .select(
            "de_analito", "area_level", "cd_pais", "cd_uf", "record_count", "patients"
        )
    )


def top_results(exams: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each analyte's most frequent qualitative results and their share of its qualitative total.

    Spark keeps only each task's top rows per analyte before the ranking shuffle.
    """
    counts = (
        filter_qualitative_exams(exams)
        .groupBy("de_analito", "de_resultado")
        .agg(count("*").alias("record_count"))
    )
    totals = counts.groupBy("de_analito").agg(F.sum("record_count").alias("total"))
    rank_window = Window.partitionBy("de_analito").orderBy(
        desc("record_count"), "de_resultado"
    )
    ranked = counts.withColumn("result_rank", row_number().over(rank_window))
    return join_group_aggregates(
        ranked.filter(col("result_rank") <= top_n), totals, ["de_analito"]
    ).select(
        "de_analito",
        "result_rank",
        "de_resultado",
        "record_count",
        (col("record_count") / col("total")).alias("share"),
    )
