"""Stratified sampling of patients for manual audits."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from labstrata.functions.text import empty_to_null
from labstrata.hospital import PATIENT_ID
from labstrata.operators.sampling import mark_stratified_sample


def sample_patients_for_audit(
    patients: DataFrame, fraction: Fraction = Fraction(1, 10), seed: int = 0
) -> DataFrame:
    """Return one row per valid patient, flagging a fraction of each state's patients as `sampled`.

    A patient with rows in multiple states is assigned to the first in code point order.
    """
    patient_states = patients.groupBy(PATIENT_ID).agg(
        F.min(empty_to_null(col("cd_uf"))).alias("cd_uf")
    )
    return mark_stratified_sample(patient_states, PATIENT_ID, ["cd_uf"], fraction, seed)
