"""Re-identification risk audits and k-anonymization for valid, masked patient records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from labstrata.functions.text import extract_first_group, empty_to_null
from labstrata.hospital import (
    MASK_VALUE,
    PATIENT_ATTRIBUTES,
    PATIENT_ID,
    YEAR_PLACEHOLDER,
)
from labstrata.operators.joins import join_group_aggregates
from labstrata.operators.shapes import union_by_name
from labstrata.operators.winners import max_per_key
from labstrata.sources.scratch import materialize
from labstrata.specs import LOAD_DATE

# What each generalization step suppresses, in order, until a group reaches the minimum size.
GENERALIZATION_STEPS = (
    "nothing",
    "postcode",
    "town",
    "exact_year",
    "state",
    "everything",
)


def masking_coverage(patients: DataFrame) -> DataFrame:
    """Count the rows with a masked town, postcode or birth year in each state."""
    town_masked = col("cd_municipio").contains(MASK_VALUE)
    postcode_masked = col("cd_cepreduzido").contains(MASK_VALUE)
    year_masked = col("aa_nascimento") == YEAR_PLACEHOLDER
    return patients.groupBy("cd_pais", empty_to_null(col("cd_uf")).alias("cd_uf")).agg(
        count("*").alias("patient_rows"),
        count_if(town_masked).alias("town_hidden"),
        count_if(postcode_masked).alias("postcode_hidden"),
        count_if(year_masked).alias("year_hidden"),
        (count_if(town_masked | postcode_masked | year_masked) / count("*")).alias(
            "any_hidden_share"
        ),
    )


def find_small_groups(patients: DataFrame, min_patients: int = 5) -> DataFrame:
    """Return quasi-identifier groups (sex, birth year, location) smaller than `min_patients`.

    To help choose a remedy, `without_postcode` and `without_town` give each group's size after
    suppressing the postcode, or both the postcode and the town.
    """
    distinct_patients = patients.select(PATIENT_ID, *PATIENT_ATTRIBUTES).distinct()

    def count_patients_per_group(
        count_column: str, *excluded_columns: str
    ) -> tuple[DataFrame, list[str]]:
        group_keys = [
            column for column in PATIENT_ATTRIBUTES if column not in excluded_columns
        ]
        return (
            distinct_patients.groupBy(*group_keys).agg(
                count_distinct(PATIENT_ID).alias(count_column)
            ),
            group_keys,
        )

    group_sizes, _ = count_patients_per_group("patients")
    small_groups = group_sizes.filter(col("patients") < min_patients)
    small_groups = join_group_aggregates(
        small_groups, *count_patients_per_group("without_postcode", "cd_cepreduzido")
    )
    return join_group_aggregates(
        small_groups,
        *count_patients_per_group("without_town", "cd_cepreduzido", "cd_municipio")
    )


def k_anonymize_patients(patients: DataFrame, min_patients: int = 5) -> DataFrame:
    """Count `patients` per quasi-identifier group, generalizing until each has at least `min_patients`.

    Uses each patient's latest row. `withheld` names the last of the GENERALIZATION_STEPS applied.
    Only groups that are still too small move on to the next step, and those too small after the
    last step are dropped. The output has no ids, so it cannot be joined back to other tables.
    """
    group_size = col("patients")
    anonymized_groups = []
    latest_records = max_per_key(
        patients, [PATIENT_ID], [LOAD_DATE, *PATIENT_ATTRIBUTES]
    )
    remaining_groups = materialize(
        latest_records.groupBy(*PATIENT_ATTRIBUTES).agg(count("*").alias("patients"))
    )
    for step, step_name in enumerate(GENERALIZATION_STEPS):
        groups = (
            _generalize(remaining_groups, lit(step))
            .groupBy(*PATIENT_ATTRIBUTES)
            .agg(F.sum(group_size).alias("patients"))
        )
        anonymized_groups.append(
            groups.filter(group_size >= min_patients).withColumn(
                "withheld", lit(step_name)
            )
        )
        remaining_groups = groups.filter(group_size < min_patients)
    return union_by_name(anonymized_groups)


def _generalize(df: DataFrame, step: Column) -> DataFrame:
    """Add a `step` column and null out the attributes it suppresses. Years become decades, e.g. `197x`."""

    def suppress_from(step_name: str, value: Column) -> Column:
        return when(col("step") < GENERALIZATION_STEPS.index(step_name), value)

    year = col("aa_nascimento")
    decade = concat(extract_first_group(year, "([0-9]{3})[0-9x]"), lit("x"))
    return df.withColumn("step", step).withColumns(
        {
            "cd_cepreduzido": suppress_from("postcode", col("cd_cepreduzido")),
            "cd_municipio": suppress_from("town", col("cd_municipio")),
            "aa_nascimento": suppress_from("exact_year", year).otherwise(
                suppress_from("everything", decade)
            ),
            "cd_uf": suppress_from("state", col("cd_uf")),
            "cd_pais": suppress_from("everything", col("cd_pais")),
            "ic_sexo": suppress_from("everything", col("ic_sexo")),
        }
    )
