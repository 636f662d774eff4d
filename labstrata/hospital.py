"""Specs for the hospital's two source tables and the service table built from them."""

from pyspark.sql.functions import col

from labstrata.functions.numbers import age_in
from labstrata.specs import LOAD_DATE, CleanText, Extract, Mask, ServiceSpec, TableSpec

PATIENT_ID = "id_paciente"

# Source placeholders for a redacted town, postcode and birth year, and the mask that the lake
# publishes for the first two. Consumers match on the mask, so its spelling must not change.
TOWN_PLACEHOLDER = "MMMM"
POSTCODE_PLACEHOLDER = "CCCC"
YEAR_PLACEHOLDER = "AAAA"
MASK_VALUE = "HIDEN"

SEXES = ("F", "M")

# Ages at or above this threshold indicate a mistyped birth year.
MAX_AGE = 120

PATIENT_ATTRIBUTES = (
    "ic_sexo",
    "aa_nascimento",
    "cd_pais",
    "cd_uf",
    "cd_municipio",
    "cd_cepreduzido",
)

PATIENTS = TableSpec(
    name="pacientes",
    columns=(PATIENT_ID, *PATIENT_ATTRIBUTES),
    cleaning={
        "cd_municipio": Mask(TOWN_PLACEHOLDER, MASK_VALUE),
        "cd_cepreduzido": Mask(POSTCODE_PLACEHOLDER, MASK_VALUE),
    },
    required=(PATIENT_ID, "aa_nascimento", "cd_pais", "cd_municipio"),
)

EXAMS = TableSpec(
    name="exames",
    columns=(
        PATIENT_ID,
        "dt_coleta",
        "de_origem",
        "de_exame",
        "de_analito",
        "de_resultado",
        "de_unidade",
        "de_valor_referencia",
    ),
    cleaning={"de_resultado": CleanText()},
    required=(PATIENT_ID, "dt_coleta", "de_origem", "de_exame", "de_resultado"),
)

TABLES = {spec.name: spec for spec in (PATIENTS, EXAMS)}

STATE_EXTRACT = Extract(name="exames_por_pacientes_sp", column="cd_uf", value="SP")


def exams_by_patient(year: int) -> ServiceSpec:
    """Build the service spec that enriches exams with the patient's sex, location and age in `year`."""
    return ServiceSpec(
        name="exames_por_pacientes",
        facts=EXAMS,
        fact_key=PATIENT_ID,
        entities=PATIENTS,
        entity_key=PATIENT_ID,
        partition_by=("cd_pais", "cd_uf"),
        derived={"vl_idade": lambda: age_in(year, col("aa_nascimento"))},
        dropped=("aa_nascimento", LOAD_DATE),
        extracts=(STATE_EXTRACT,),
    )
