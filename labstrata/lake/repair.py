"""Repair rejected exams by imputing a missing origin or exam name from valid exams."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, forall, max_by, struct, when

from labstrata.functions.text import empty_to_null, is_filled
from labstrata.hospital import EXAMS, PATIENT_ID
from labstrata.lake.config import REJECTED, LakeConfig
from labstrata.operators.curation import is_valid
from labstrata.operators.joins import join_group_aggregates
from labstrata.sources.scratch import materialize
from labstrata.sources.tables import read_table, write_table

REPAIRED = "repaired"

# For each imputable column, the join key used to find the valid exams that supply its value.
IMPUTATION_KEYS = {"de_origem": (PATIENT_ID, "dt_coleta"), "de_exame": ("de_analito",)}

MIN_AGREEMENT = Fraction(9, 10)


def repair_exams(spark: SparkSession, lake: LakeConfig) -> DataFrame:
    """Overwrite the `repaired` zone and return all rejected exams with a `repaired` flag.

    Imputed values are kept only if they make the row valid; otherwise the row is returned unchanged.
    The hot and rejected zones are not modified, so imputed values never feed into later repairs.
    """
    hot = read_table(spark, lake.curated_table(EXAMS.name))
    rejected = read_table(spark, lake.curated_table(EXAMS.name, REJECTED))
    df = rejected.withColumn("_original", struct("*"))
    for column, key_columns in IMPUTATION_KEYS.items():
        df = join_group_aggregates(
            df, _get_consensus_values(hot, column, key_columns), key_columns, "left"
        )
        df = df.withColumn(
            column, coalesce(empty_to_null(col(column)), "_evident")
        ).drop("_evident")
    is_repaired = col(REPAIRED)
    resolved = {
        name: when(is_repaired, col(name)).otherwise(col("_original")[name])
        for name in IMPUTATION_KEYS
    }
    flagged = materialize(
        df.withColumn(REPAIRED, is_valid(df, EXAMS))
        .withColumns(resolved)
        .drop("_original")
    )
    write_table(
        flagged.filter(is_repaired).drop(REPAIRED),
        lake.curated_table(EXAMS.name, REPAIRED),
    )
    return flagged


def _get_consensus_values(
    hot: DataFrame, column: str, key_columns: Sequence[str]
) -> DataFrame:
    """Return the mode of `column` per fully populated key, or null if its share is below `MIN_AGREEMENT`."""
    has_consensus = (
        F.max("count") * MIN_AGREEMENT.denominator
        >= F.sum("count") * MIN_AGREEMENT.numerator
    )
    return (
        hot.filter(forall(array(*key_columns), is_filled))
        .groupBy(*key_columns, column)
        .count()
        .groupBy(*key_columns)
        .agg(when(has_consensus, max_by(column, "count")).alias("_evident"))
    )
