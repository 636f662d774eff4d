"""Helpers that return the built-in queries' output tables with fixed schemas."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    lit,
    octet_length,
    substring_index,
)

from labstrata.functions.lines import table_of
from labstrata.hospital import PATIENT_ID, PATIENTS, TABLES
from labstrata.lake.config import LakeConfig
from labstrata.operators.shapes import align_columns, union_by_name
from labstrata.plans.inputs import SERVICE_SPEC
from labstrata.sources.files import assign_line_numbers, read_raw_lines
from labstrata.sources.scratch import materialize
from labstrata.sources.storage import Storage
from labstrata.sources.tables import list_tables, read_table
from labstrata.specs import LOAD_DATE

# Some sources name the unit column cd_unidade; it is passed through under that name.
DELIVERED_EXAM_COLUMNS = (
    "dt_coleta",
    "de_origem",
    "de_exame",
    "de_analito",
    "de_resultado",
    "de_unidade",
    "cd_unidade",
    "de_valor_referencia",
)


def union_with_table_name(dfs_by_table: Mapping[str, DataFrame]) -> DataFrame:
    """Union the DataFrames, adding a leading `table_name` column to identify each row's source."""
    return union_by_name(
        df.select(lit(name).alias("table_name"), "*")
        for name, df in dfs_by_table.items()
    )


def read_raw_layer(spark: SparkSession, lake: LakeConfig) -> DataFrame:
    """Union the raw patients and exams tables; a table that received no files contributes no rows."""
    columns = [*PATIENTS.columns, *DELIVERED_EXAM_COLUMNS, LOAD_DATE]
    raw_tables = list_tables(spark, lake.raw)
    empty_df = spark.range(0).select(lit(None).cast("date").alias(LOAD_DATE))
    return union_with_table_name(
        {
            name: align_columns(
                (
                    read_table(spark, lake.raw_table(name))
                    if name in raw_tables
                    else empty_df
                ),
                columns,
            )
            for name in TABLES
        }
    )


def read_delivered_service_table(spark: SparkSession, lake: LakeConfig) -> DataFrame:
    """Read the service table of a lake loaded from files, selecting only the expected columns."""
    patient_columns = [
        "ic_sexo",
        "cd_pais",
        "cd_uf",
        "cd_municipio",
        "cd_cepreduzido",
        "vl_idade",
    ]
    service_df = read_table(spark, lake.service_table(SERVICE_SPEC.name))
    return align_columns(
        service_df, [PATIENT_ID, *DELIVERED_EXAM_COLUMNS, *patient_columns]
    )


def summarize_file_ingestion(
    lines_df: DataFrame, lake: LakeConfig, load_date: date, file_column: str
) -> DataFrame:
    """Return the delivery count, raw row count and size of that date's history copy per top-level file name."""
    spark = lines_df.sparkSession
    file_name = col("file_name")
    storage = Storage(spark)
    history_dir = storage.qualified(lake.history_folder(load_date))
    file_sizes = {
        f"{history_dir}/{file}": size
        for file, size in storage.file_sizes(history_dir).items()
    }
    history_df = assign_line_numbers(
        materialize(read_raw_lines(spark, file_sizes)), file_sizes
    )
    raw_dfs = (
        read_table(spark, f"{lake.raw}/{folder}")
        for folder in list_tables(spark, lake.raw)
    )
    source_dfs = [
        lines_df.filter(~file_name.contains("/")).select(
            file_name, "delivered_on", lit(None).alias(LOAD_DATE)
        ),
        history_df.select(
            substring_index("path", "/", -1).alias("file_name"),
            octet_length("line").alias("bytes"),
        ),
        *(df.select(col(file_column).alias("file_name"), LOAD_DATE) for df in raw_dfs),
    ]
    return (
        union_by_name(source_dfs)
        .groupBy(file_name)
        .agg(
            table_of(file_name).alias("table_name"),
            F.size(collect_set("delivered_on")).cast("long").alias("deliveries"),
            count(LOAD_DATE).alias("loaded_rows"),
            count("bytes").alias("history_lines"),
            F.sum(col("bytes") + 1).alias("history_bytes"),
        )
    )
