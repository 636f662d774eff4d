"""The report job: count the qualitative results per analyte in an extract."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from labstrata.functions.text import is_qualitative
from labstrata.hospital import STATE_EXTRACT
from labstrata.operators.joins import join_group_aggregates
from labstrata.sources.tables import read_table


def report(
    spark: SparkSession, service_dir: str, extract: str = STATE_EXTRACT.name
) -> DataFrame:
    """Return an extract's ranked counts of qualitative results per analyte, in descending order."""
    df = read_table(spark, f"{service_dir}/{extract}")
    return ranked_counts(df.filter(is_qualitative(col("de_resultado"))), "de_analito")


def ranked_counts(df: DataFrame, category: str) -> DataFrame:
    """Count rows per non-null category, in descending order. Ties share the same `count_rank`.

    The single-partition window ranks only distinct counts, and n rows have fewer than sqrt(2n) of those.
    """
    counts = (
        df.dropna(subset=category)
        .groupBy(category)
        .agg(F.count("*").alias("record_count"))
    )
    count_desc = desc("record_count")
    num_preceding = F.sum("count").over(Window.orderBy(count_desc)) - col("count")
    ranks = (
        counts.groupBy("record_count")
        .count()
        .select("record_count", (num_preceding + 1).cast("int").alias("count_rank"))
    )
    return join_group_aggregates(counts, ranks, ["record_count"]).orderBy(
        count_desc, category
    )


def render_bar_chart(
    counts: DataFrame, bars: int | None = None, width: int = 60
) -> str:
    """Render ranked counts as a terminal bar chart, limited to the first `bars` rows if given."""
    top_rows = counts.collect() if bars is None else counts.take(bars)
    label_width = max((len(label) for label, *_ in top_rows), default=0)
    return "\n".join(
        f"{label:<{label_width}} {'#' * ceil(width * count / top_rows[0].record_count)} {count}"
        for label, count, _ in top_rows
    )
