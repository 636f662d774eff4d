"""Tests for the publish and report jobs."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import least, lit

from labstrata.hospital import EXAMS, PATIENTS, STATE_EXTRACT, exams_by_patient
from labstrata.lake.normalize import curate, normalize
from labstrata.lake.publish import publish, service_rows
from labstrata.lake.report import render_bar_chart, report
from labstrata.sources.tables import read_table, write_table
from labstrata.specs import CleanText, ServiceSpec, TableSpec
from tests.builders import (
    bag,
    exam,
    make_exams_df,
    df_from_columns,
    patient,
    make_patients_df,
    get_physical_plan,
)

SERVICE_TABLE_SPEC = exams_by_patient(2024)


def publish_and_read(spark, lake, patients, exams, spec=SERVICE_TABLE_SPEC):
    curate(
        [
            (make_patients_df(spark, patients), PATIENTS),
            (make_exams_df(spark, exams), EXAMS),
        ],
        lake,
    )
    publish(spark, lake, spec)
    return read_table(spark, lake.service_table(spec.name))


def test_publishes_externally_curated_tables_with_age_and_state_extract(spark, lake):
    patients_df = make_patients_df(
        spark, [patient("1"), patient("2", aa_nascimento="1950", cd_uf="RJ")]
    )
    exams_df = make_exams_df(spark, [exam("2"), exam("1", dt_coleta="04/06/202")])
    tables = {
        "pacientes": patients_df,
        "exames": exams_df.withColumnRenamed("de_unidade", "cd_unidade"),
    }
    for name, df in tables.items():
        df.toDF(*map(str.upper, df.columns)).write.parquet(lake.curated_table(name))
    publish(spark, lake, SERVICE_TABLE_SPEC)

    service_df = spark.read.parquet(lake.service_table("exames_por_pacientes"))
    source_columns = {name for df in tables.values() for name in df.columns}
    assert set(map(str.lower, service_df.columns)) == source_columns - {
        "aa_nascimento",
        "dt_carga",
    } | {"vl_idade"}
    assert bag(service_df, "id_paciente", "vl_idade") == {
        ("1", 44.0): 1,
        ("2", 74.0): 1,
    }
    extract = pq.read_table(
        lake.service_table("exames_por_pacientes_sp"), columns=["ID_PACIENTE", "CD_UF"]
    )
    assert extract.to_pylist() == [{"ID_PACIENTE": "1", "CD_UF": "SP"}]


def test_join_fans_out_on_duplicate_patients_and_excludes_unmatched_or_rejected_rows(
    spark, lake
):
    patients = [
        patient("a"),
        patient("a", cd_uf="RJ"),
        patient("b", cd_pais=""),
        patient("c"),
    ]
    exams = [
        exam("a"),
        exam("a"),
        exam("A"),
        exam("b"),
        exam("c", de_exame=None),
        exam("d"),
    ]
    service_df = publish_and_read(spark, lake, patients, exams)
    assert bag(service_df, "id_paciente", "cd_uf") == {("a", "SP"): 2, ("a", "RJ"): 2}
    extract_df = read_table(spark, lake.service_table(STATE_EXTRACT.name))
    assert bag(extract_df) == bag(service_df.filter("cd_uf = 'SP'"))


def test_partition_values_are_read_as_strings_and_support_pruning(spark, lake):
    states = ["07", "SP/RJ", "SP ", "", None]
    service_df = publish_and_read(
        spark, lake, [patient(cd_pais="01", cd_uf=state) for state in states], [exam()]
    )
    assert bag(service_df, "cd_uf") == {
        ("07",): 1,
        ("SP/RJ",): 1,
        ("SP ",): 1,
        (None,): 2,
    }
    assert bag(service_df, "cd_pais") == {("01",): 5}
    [file] = Path(
        lake.service_table(SERVICE_TABLE_SPEC.name), "cd_pais=01", "cd_uf=07"
    ).glob("*.parquet")
    assert pq.read_metadata(file).row_group(0).column(0).compression == "SNAPPY"
    assert "PartitionFilters: [isnotnull(cd_uf" in get_physical_plan(
        service_df.filter("cd_uf = 'SP'")
    )
    assert read_table(spark, lake.service_table(STATE_EXTRACT.name)).isEmpty()


def test_skewed_partition_is_written_by_multiple_tasks(spark, lake, configure):
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    skewed_df = spark.range(0, 100_000, numPartitions=8).withColumn(
        "state", least("id", lit(2))
    )
    write_table(skewed_df, lake.service, ["state"])
    file_counts = [
        len(list(Path(lake.service, f"state={state}").glob("*.parquet")))
        for state in range(3)
    ]
    assert file_counts[:2] == [1, 1] and file_counts[2] >= 4


def test_custom_tables_are_normalized_and_published_from_specs(spark, lake):
    stays = TableSpec(
        "stays", required=("ward_id", "outcome"), cleaning={"outcome": CleanText()}
    )
    wards = TableSpec("wards", required=("id", "site"))
    write_table(
        df_from_columns(spark, ward_id=[0, 0, 1], outcome=[" Went  HOME", " ", "x"]),
        lake.raw_table("stays"),
    )
    write_table(
        df_from_columns(spark, id=[0, 1], site=[7, None]), lake.raw_table("wards")
    )
    normalize(spark, lake, {"stays": stays, "wards": wards})
    publish(
        spark,
        lake,
        ServiceSpec(
            "stays_by_ward", stays, "ward_id", wards, "id", partition_by=("site",)
        ),
    )
    assert bag(read_table(spark, lake.service_table("stays_by_ward"))) == {
        (0, "went home", 7): 1
    }


def test_join_resolves_column_name_collision_with_table_prefix(spark):
    exams_df = make_exams_df(spark, [exam()]).withColumn("nu_lote", lit("e"))
    patients_df = make_patients_df(spark, [patient()]).withColumn("nu_lote", lit("p"))
    service_df = service_rows(exams_df, patients_df, SERVICE_TABLE_SPEC)
    assert bag(service_df, "nu_lote", "pacientes_nu_lote") == {("e", "p"): 1}


def test_report_counts_qualitative_results_in_descending_order(spark, lake):
    analytes = ["b", "b", "a", "a", "c", "c", "c", "c", "", None, "d"]
    extract_df = df_from_columns(
        spark, de_analito=analytes, de_resultado=[*["não detectado"] * 10, "2+"]
    )
    write_table(extract_df, lake.service_table(STATE_EXTRACT.name))
    counts_df = report(spark, lake.service)
    assert list(map(tuple, counts_df.collect())) == [
        ("c", 4, 1),
        ("a", 2, 2),
        ("b", 2, 2),
        ("", 1, 4),
    ]
    assert render_bar_chart(counts_df, bars=2, width=8) == "c ######## 4\na #### 2"


def test_report_error_includes_missing_extract_path(spark, lake):
    with pytest.raises(FileNotFoundError, match="service/exames_por_pacientes_sp"):
        report(spark, lake.service)
