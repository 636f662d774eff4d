"""Pre-ingestion checks for delivered files and archives.

Files are represented as one row per line: `file_name`, `delivered_on`, `line_no` and `line_text`.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_intersect,
    array_join,
    coalesce,
    col,
    concat,
    count,
    count_if,
    date_format,
    greatest,
    lag,
    least,
    lit,
    lower,
    nullif,
    octet_length,
    size,
    transform,
    when,
)

from labstrata.functions.lines import (
    is_blank,
    is_csv,
    split_fields,
    table_of,
    unquote,
    strip_byte_order_mark,
)
from labstrata.operators.joins import join_group_aggregates, join_skewed
from labstrata.operators.shapes import parse_and_drop_nulls
from labstrata.sources.archives import summarize_archives
from labstrata.sources.scratch import materialize
from labstrata.specs import TableSpec

FILE_KEY = ("file_name", "delivered_on")


def latest_deliveries(lines_df: DataFrame) -> DataFrame:
    """Return the lines of each file name's latest delivery, matching what a staging folder would contain."""
    latest_df = lines_df.groupBy("file_name").agg(
        F.max("delivered_on").alias("delivered_on")
    )
    return join_skewed(lines_df, materialize(latest_df), FILE_KEY)


def file_routing(lines_df: DataFrame) -> DataFrame:
    """Return each file's ingestion action, target table, history folder and size."""
    file_name = col("file_name")
    in_subfolder = file_name.contains("/")
    action = (
        when(in_subfolder, "subfolder")
        .when(~is_csv(file_name), "not_csv")
        .when(table_of(file_name).isNull(), "unroutable")
        .otherwise("load")
    )
    history_folder = concat(lit("history-"), date_format("delivered_on", "yyyyMMdd"))
    return (
        lines_df.groupBy(*FILE_KEY)
        .agg(
            count_if(~is_blank(col("line_text"))).alias("filled_lines"),
            F.sum(octet_length("line_text") + 1).alias("byte_count"),
        )
        .select(
            *FILE_KEY,
            action.alias("action"),
            table_of(file_name).alias("table_name"),
            when(~in_subfolder, history_folder).alias("history_folder"),
            greatest(col("filled_lines") - 1, lit(0)).alias("data_lines"),
            "byte_count",
        )
    )


def file_headers(lines_df: DataFrame) -> DataFrame:
    """Return each file's first non-blank line as `header` and `header_no`, both null if there is none.

    The line number is aggregated first and joined back to get the text, because including the text
    in the aggregation would require sorting all lines.
    """
    non_blank_line_no = when(~is_blank(col("line_text")), col("line_no"))
    header_positions_df = materialize(
        lines_df.groupBy(*FILE_KEY).agg(F.min(non_blank_line_no).alias("line_no"))
    )
    headers_df = lines_df.join(header_positions_df, [*FILE_KEY, "line_no"], "left_semi")
    blank_files_df = header_positions_df.filter(col("line_no").isNull())
    return headers_df.unionByName(blank_files_df, allowMissingColumns=True).select(
        *FILE_KEY,
        col("line_no").alias("header_no"),
        strip_byte_order_mark(col("line_text")).alias("header"),
    )


def header_drift(lines_df: DataFrame, specs: Mapping[str, TableSpec]) -> DataFrame:
    """Report missing, extra and reordered header columns for each CSV file whose table has a spec."""
    table_name = table_of(col("file_name"))
    expected = coalesce(
        *(when(table_name == name, lit(list(specs[name].columns))) for name in specs)
    )
    actual = transform(split_fields(col("header")), lambda field: lower(unquote(field)))
    headers_df = file_headers(lines_df.filter(is_csv(col("file_name"))))
    headers_df = parse_and_drop_nulls(headers_df, expected=expected).withColumn(
        "found", coalesce(actual, array())
    )
    extra_columns = F.filter("found", lambda name: ~array_contains("expected", name))
    is_reordered = array_intersect("found", "expected") != array_intersect(
        "expected", "found"
    )
    return headers_df.select(
        *FILE_KEY,
        table_name.alias("table_name"),
        array_join(array_except("expected", "found"), ",").alias("missing_columns"),
        array_join(extra_columns, ",").alias("extra_columns"),
        is_reordered.alias("reordered"),
    )


def malformed_lines(lines_df: DataFrame) -> DataFrame:
    """Return the CSV lines that permissive parsing would pad, truncate or mistake for data."""
    lines_df = lines_df.filter(is_csv(col("file_name")) & ~is_blank(col("line_text")))
    headers_df = file_headers(lines_df).withColumn(
        "expected_fields", size(split_fields(col("header")))
    )
    expected = col("expected_fields")
    actual = col("found_fields")
    is_repeated_header = col("line_text") == col("header")
    problem = (
        when(is_repeated_header, "repeated_header")
        .when(actual < expected, "too_few_fields")
        .otherwise("too_many_fields")
    )
    field_counts_df = lines_df.withColumn(
        "found_fields", size(split_fields(col("line_text")))
    )
    return (
        join_skewed(field_counts_df, materialize(headers_df), FILE_KEY)
        .filter(
            (col("line_no") > col("header_no"))
            & (is_repeated_header | (actual != expected))
        )
        .select(
            *FILE_KEY,
            "line_no",
            problem.alias("problem"),
            expected,
            actual,
            "line_text",
        )
    )


def redelivery_changes(lines_df: DataFrame) -> DataFrame:
    """Count the lines retained, added and removed since the previous delivery of the same file name.

    Only file names delivered more than once are compared. Their lines are partitioned by text so
    that no single task processes an entire file.
    """
    file_window = Window.partitionBy("file_name")
    delivery_window = file_window.orderBy("delivered_on")
    deliveries_df = materialize(
        lines_df.groupBy(*FILE_KEY)
        .agg(count("*").alias("size"))
        .select(
            "*",
            lag("delivered_on").over(delivery_window).alias("previous_on"),
            lag("size").over(delivery_window).alias("previous_size"),
            (count("*").over(file_window) > 1).alias("repeated"),
        )
        .filter("repeated")
    )
    line_window = Window.partitionBy("file_name", "line_text").orderBy("delivered_on")
    in_previous_delivery = lag("delivered_on").over(line_window) == col("previous_on")
    retained_count = when(
        in_previous_delivery, least("count", lag("count").over(line_window))
    ).otherwise(0)
    added_count = col("size") - col("kept_lines")
    removed_count = col("previous_size") - col("kept_lines")
    return (
        join_skewed(lines_df, deliveries_df, FILE_KEY)
        .groupBy(*deliveries_df.columns, "line_text")
        .count()
        .withColumn("kept", retained_count)
        .dropna(subset="previous_on")
        .groupBy(*deliveries_df.columns)
        .agg(F.sum("kept").alias("kept_lines"))
        .select(
            *FILE_KEY,
            "previous_on",
            "kept_lines",
            added_count.alias("added_lines"),
            removed_count.alias("removed_lines"),
            ((added_count == 0) & (removed_count == 0)).alias("unchanged"),
        )
    )


def archive_inventory(archives: DataFrame) -> DataFrame:
    """Summarize each archive's contents, whether it is corrupt, and which earlier upload it duplicates."""
    summaries_df = materialize(summarize_archives(archives))
    originals_df = summaries_df.groupBy("digest").agg(
        F.min("archive_id").alias("original")
    )
    return join_group_aggregates(summaries_df, originals_df, ["digest"]).select(
        "archive_id",
        when(col("problem").isNull(), "ok").otherwise("broken").alias("status"),
        nullif("original", "archive_id").alias("repeat_of"),
        "member_count",
        "csv_count",
        "unpacked_bytes",
    )
