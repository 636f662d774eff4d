"""Shared parsers and filters for valid exams: dates, values, virus tests and blood counts."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, when

from labstrata.functions.dates import parse_day
from labstrata.functions.numbers import (
    exact_mean,
    parse_limit,
    parse_number,
    parse_range,
)
from labstrata.functions.text import is_qualitative
from labstrata.hospital import EXAMS, PATIENT_ID
from labstrata.operators.shapes import parse_and_drop_nulls

COLLECTION_DATE = "collected_on"

# Values are comparable only within one analyte and unit.
SERIES_KEY = ("de_analito", "de_unidade")

# The virus test analyte and its two conclusive results after cleaning.
VIRUS_TEST = "COVID-19 PCR"
POSITIVE = "detectado"
NEGATIVE = "não detectado"

# Blood count analytes, keyed by their column name in wide tables.
BLOOD_COUNT_ANALYTES = {
    "hemoglobina": "Hemoglobina",
    "hematocrito": "Hematócrito",
    "eritrocitos": "Eritrócitos",
    "leucocitos": "Leucócitos",
    "neutrofilos": "Neutrófilos",
    "linfocitos": "Linfócitos",
    "eosinofilos": "Eosinófilos",
    "plaquetas": "Plaquetas",
}


def filter_dated_exams(exams: DataFrame) -> DataFrame:
    """Return exams with a valid collection date, parsed into `collected_on`."""
    return parse_and_drop_nulls(exams, **{COLLECTION_DATE: parse_day(col("dt_coleta"))})


def filter_numeric_exams(exams: DataFrame) -> DataFrame:
    """Return exams with an analyte and a numeric `value`, filling null units with an empty string."""
    exams_with_analyte = exams.dropna(subset="de_analito").fillna("", "de_unidade")
    return parse_and_drop_nulls(
        exams_with_analyte, value=parse_number(col("de_resultado"))
    )


def filter_qualitative_exams(exams: DataFrame) -> DataFrame:
    """Return exams with an analyte and a qualitative result."""
    return exams.filter(
        col("de_analito").isNotNull() & is_qualitative(col("de_resultado"))
    )


def is_positive_test() -> Column:
    """Return whether a conclusive virus test is positive, or null for any other row."""
    result = col("de_resultado")
    outcome = when(result == NEGATIVE, False).when(result == POSITIVE, True)
    return when(col("de_analito") == VIRUS_TEST, outcome)


def filter_conclusive_virus_tests(exams: DataFrame) -> DataFrame:
    """Return conclusive virus tests with a boolean `positive` column."""
    return parse_and_drop_nulls(
        exams.filter(col("de_analito") == VIRUS_TEST), positive=is_positive_test()
    )


def filter_blood_count_exams(
    exams: DataFrame, columns: Collection[str] = BLOOD_COUNT_ANALYTES
) -> DataFrame:
    """Return the numeric exams for the given blood count columns."""
    return filter_numeric_exams(
        exams.filter(
            col("de_analito").isin([BLOOD_COUNT_ANALYTES[name] for name in columns])
        )
    )


def blood_count_mean_exprs(
    columns: Collection[str] = BLOOD_COUNT_ANALYTES,
) -> list[Column]:
    """Build a mean aggregate expression over numeric exams for each given blood count column."""
    return [
        exact_mean(
            when(col("de_analito") == BLOOD_COUNT_ANALYTES[name], col("value"))
        ).alias(name)
        for name in columns
    ]


def build_blood_panels(
    exams: DataFrame, columns: Collection[str] = BLOOD_COUNT_ANALYTES
) -> DataFrame:
    """Return one row per patient and day with the mean of each blood count analyte."""
    return (
        filter_dated_exams(filter_blood_count_exams(exams, columns))
        .groupBy(PATIENT_ID, COLLECTION_DATE)
        .agg(*blood_count_mean_exprs(columns), count("*").alias("result_count"))
    )


def parse_results(exams: DataFrame) -> DataFrame:
    """Parse each exam's date, result and reference range into typed columns; malformed values become null."""
    result = col("de_resultado")
    number = col("number")
    limit = col("limit")
    low, high = parse_range(col("de_valor_referencia"))
    result_kind = (
        when(number.isNotNull(), "number")
        .when(
            limit.isNotNull(),
            when(result.startswith("<"), "below_limit").otherwise("above_limit"),
        )
        .when(is_qualitative(result), "qualitative")
        .otherwise("other")
    )
    return exams.withColumns(
        {"number": parse_number(result), "limit": parse_limit(result)}
    ).select(
        *EXAMS.columns,
        parse_day(col("dt_coleta")).alias(COLLECTION_DATE),
        result_kind.alias("result_kind"),
        coalesce(number, limit).alias("result_value"),
        low.alias("ref_low"),
        high.alias("ref_high"),
    )
