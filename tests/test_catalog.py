"""Tests for catalog builds, rebuilds and merges, including recovery from interrupted runs."""

from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from stemwood.operators.integrity import audit_keys
from stemwood.plans import workflow
from stemwood.plans.build import build_catalog, build_catalog_tables, get_reports_dir
from stemwood.plans.extend import extend_catalog
from stemwood.plans.merge import merge_changes
from stemwood.schemas import (
    CATALOG_TAXON,
    CLEAN_COLUMNS,
    FACT_TABLE,
    ORIGIN,
    build_schema,
)
from stemwood.sources.catalog import (
    TABLE_COLUMNS,
    Catalog,
    create_catalog,
    open_catalog,
)
from stemwood.sources.outputs import read_output
from tests.builders import (
    EQUATION_ROW,
    application,
    change,
    build_csv_text,
    timestamp_for_day,
    create_df,
    build_sheets,
    write_files,
    xlsx,
)
from tests.comparing import assert_same_rows
from tests.stops import stopped_before_writing


def record(state, level=None, description=None, source=None, **columns):
    level_columns = {"nivel_asignacion": level, "nivel_asignacion_desc": description}
    return {"estado": state, "fuente_clave": source, **level_columns, **columns}


def snapshot_catalog(catalog):
    return {
        name: sorted(map(repr, catalog.table(name).collect())) for name in TABLE_COLUMNS
    }


def collect_states(catalog):
    return sorted(
        catalog.table(FACT_TABLE).select("equation_application_id", "estado").collect()
    )


@pytest.fixture
def catalog(spark, tmp_path):
    """Return a published catalog with three fact rows."""
    dimension_values = {
        "nivel_asignacion_desc": "Propia",
        "fuente_clave": "S1",
        "fuente_referencia": "Pérez",
    }
    facts_df = create_df(
        spark,
        "equation_application",
        [application(n, **dimension_values) for n in (1, 2, 3)],
    )
    published_catalog = Catalog(spark, str(tmp_path / "catalog"))
    published_catalog.publish(
        build_catalog_tables(facts_df), "it's old", timestamp_for_day(0)
    )
    return published_catalog


def test_build_assigns_ids_derives_dimensions_and_writes_reports(spark, tmp_path):
    first_records = [
        record("Z1", 2, "Dos", "S1", ecuacion_normalizada=" LN (diam)"),
        ["damaged"],
    ]
    second_records = [
        record("a1", 2, "Two", ecuacion_numpy="kept"),
        record("a2", None, "No level", "NA"),
    ]
    files = {
        "Z.csv": build_csv_text(first_records),
        "a.csv": build_csv_text(second_records),
        "other.csv": "x,y\n1,2\n",
    }
    csv_dir = write_files(tmp_path / "csv", files)

    built_catalog = build_catalog(
        spark,
        csv_dir,
        str(tmp_path / "catalog"),
        built_at=timestamp_for_day(30, hours=8),
    )
    assert_same_rows(
        built_catalog.table(FACT_TABLE).select(
            "equation_application_id", "estado", "ecuacion_numpy"
        ),
        [(1, "Z1", "np.log(diam)"), (2, "a1", "kept"), (3, "a2", None)],
    )
    assert built_catalog.table("assignment_level").collect() == [(2, "Dos"), (2, "Two")]
    assert built_catalog.table("source_reference").collect() == [
        ("NA", None),
        ("S1", None),
    ]
    assert built_catalog.metadata() == {
        "built_at": "2020-01-31 08:00:00",
        "csv_path": csv_dir,
        "n_equation_application": "3",
    }
    assert_same_rows(
        read_output(spark, get_reports_dir(built_catalog), "key_violations"),
        [("assignment_level", "nivel_asignacion", "2", "duplicate_key", 2)],
    )
    assert_same_rows(
        read_output(spark, get_reports_dir(built_catalog), "quarantine").select(
            "csv_path", "record"
        ),
        [("Z.csv", "damaged"), ("other.csv", "x,y")],
    )


def test_audit_keys_finds_orphan_and_duplicate_keys(spark):
    rows = [application(1, fuente_clave="S1"), application(1, nivel_asignacion=9)]
    tables = build_catalog_tables(create_df(spark, "equation_application", rows))
    tables["assignment_level"] = tables["assignment_level"].filter(
        "nivel_asignacion < 9"
    )
    tables["db_meta"] = create_df(
        spark, "key string, value string", [("csv_path", "staged")]
    )
    assert_same_rows(
        audit_keys(tables),
        [
            (FACT_TABLE, "equation_application_id", "1", "duplicate_key", 2),
            (FACT_TABLE, "nivel_asignacion", "9", "orphan_key", 1),
        ],
    )


def test_new_catalog_has_four_empty_typed_tables(spark, tmp_path):
    new_catalog = create_catalog(spark, str(tmp_path))
    for name, columns in TABLE_COLUMNS.items():
        table_df = spark.read.parquet(f"{tmp_path}/{name}/*")
        assert (
            table_df.select(*columns).schema == build_schema(columns)
            and table_df.isEmpty()
        )
    assert new_catalog.metadata() == {}
    with pytest.raises(FileNotFoundError):
        open_catalog(spark, str(tmp_path))


def test_invalid_input_leaves_catalog_unchanged(spark, tmp_path, catalog):
    before = snapshot_catalog(catalog)
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        build_catalog(spark, str(tmp_path / "absent"), catalog.location)
    with pytest.raises(ValueError, match="No record"):
        build_catalog(
            spark, write_files(tmp_path / "csv", {"a.csv": "x;y\n"}), catalog.location
        )
    assert snapshot_catalog(catalog) == before


@pytest.mark.parametrize("table_name", ["source_reference", "db_meta"])
def test_interrupted_rebuild_is_not_visible_and_can_be_retried(
    spark, tmp_path, catalog, table_name
):
    before = snapshot_catalog(catalog)
    csv_dir = write_files(
        tmp_path / "csv", {"a.csv": build_csv_text([record("Sur", 5, "Cinco", "S9")])}
    )
    with stopped_before_writing(table_name):
        build_catalog(spark, csv_dir, catalog.location)
    assert snapshot_catalog(catalog) == before

    # A later merge must not expose the interrupted run's uncommitted writes either.
    merge_changes(
        catalog, create_df(spark, "equation_changes", []), timestamp_for_day(0)
    )
    assert snapshot_catalog(catalog) == before

    build_catalog(spark, csv_dir, catalog.location)
    assert collect_states(catalog) == [(1, "Sur")]
    assert catalog.table("assignment_level").collect() == [(5, "Cinco")]
    assert catalog.table("source_reference").collect() == [("S9", None)]
    active_dirs = {
        path.rpartition("/")[0] for path in catalog.table(FACT_TABLE).inputFiles()
    }
    superseded_dirs = {
        path.replace("file:", "file://") for path in catalog.superseded()
    }
    assert len(superseded_dirs) >= 6 and active_dirs.isdisjoint(superseded_dirs)


def test_merge_applies_latest_change_and_is_idempotent(spark, catalog):
    raw_values = {"estado": " Sur ", "nivel_asignacion": "1.0", "fuente_clave": "S2"}
    rows = [
        change(1, 1, "delete", when=5),
        change(2, 1, "upsert", when=4, estado="Too early"),
        change(3, 2, "delete", when=5),
        change(4, 2, "upsert", when=5, **raw_values),
        change(5, 7, "upsert", when=1, estado="Nuevo"),
        change(6, 8, "delete", when=1),
        change(7, 3, "review", when=9),
    ]
    changes_df = create_df(spark, "equation_changes", rows * 2)
    with stopped_before_writing("db_meta"):
        merge_changes(catalog, changes_df)
    assert collect_states(catalog) == [(1, "Norte"), (2, "Norte"), (3, "Norte")]

    merge_changes(catalog, changes_df, timestamp_for_day(1))
    assert collect_states(catalog) == [(2, "Sur"), (3, "Norte"), (7, "Nuevo")]
    assert (
        catalog.facts().filter("last_change_id = 4").first().nivel_asignacion_desc
        == "Propia"
    )
    assert_same_rows(catalog.table("source_reference"), [("S1", "Pérez"), ("S2", None)])
    assert list(catalog.metadata().values()) == ["2020-01-02 00:00:00", "it's old", "3"]
    unknown_changes_df = read_output(spark, get_reports_dir(catalog), "unknown_changes")
    assert unknown_changes_df.select("change_id").collect() == [(7,)]

    after_merge = snapshot_catalog(catalog)
    for _ in range(2):
        merge_changes(catalog, changes_df, timestamp_for_day(1))
    assert snapshot_catalog(catalog) == after_merge
    assert all("snapshot" in path for path in catalog.table(FACT_TABLE).inputFiles())


def test_registered_sql_tables_reflect_latest_commit(spark, tmp_path, catalog):
    query = """SELECT count(*), (FROM forestry.db_meta SELECT max(value) WHERE key LIKE 'n%')
        FROM forestry.equation_application JOIN forestry.source_reference USING (fuente_clave)"""
    catalog.register("forestry")
    assert spark.sql(query).first() == (3, "3")

    snapshot_files = set(catalog.table(FACT_TABLE).inputFiles())
    delete_df = create_df(spark, "equation_changes", [change(1, 1, "delete", when=1)])
    merge_changes(open_catalog(spark, catalog.location), delete_df)
    assert spark.sql(query).first() == (2, "2")
    assert snapshot_files < set(
        spark.table("forestry.equation_application").inputFiles()
    )

    csv_dir = write_files(
        tmp_path / "csv", {"a.csv": build_csv_text([record("Sur", source="S9")])}
    )
    with stopped_before_writing("db_meta"):
        build_catalog(spark, csv_dir, catalog.location)
    assert spark.sql(query).first() == (2, "2")
    build_catalog(spark, csv_dir, catalog.location)
    assert spark.sql(query).first() == (1, "1")


def test_point_lookups_skip_most_catalog_rows(spark, tmp_path, like_a_cluster):
    def make_row(n):
        lookup_keys = {
            CATALOG_TAXON: f"T{n // 10 * 37 % 400}",
            "fuente_clave": f"S{n // 10 * 53 % 400}",
        }
        return application(n * 7919 % 4000, clave_umafor=f"{n // 10:03}", **lookup_keys)

    published_catalog = Catalog(spark, str(tmp_path))
    published_catalog.publish(
        build_catalog_tables(create_df(spark, FACT_TABLE, map(make_row, range(4000)))),
        "test",
    )
    published_catalog.register("lookups")
    for key in (
        CATALOG_TAXON,
        "clave_umafor",
        "fuente_clave",
        "equation_application_id",
    ):
        result_df = spark.sql(
            f"FROM lookups.{FACT_TABLE} SELECT * WHERE {key} = ?", [make_row(1234)[key]]
        )
        assert result_df.collect()
        scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        assert 0 < scan.metrics().apply("numOutputRows").value() < 4000 / 3


def test_extend_catalog_appends_only_new_records(spark, tmp_path, catalog):
    existing_record = {
        **application(0),
        "fuente_clave": " S1",
        "ecuacion_raw": "0.01*diam\n",
    }
    records = [
        existing_record,
        record("Sur ", 7, "Siete", "S1"),
        ["damaged"],
        record("Sur", 7, None, "S1"),
    ]
    csv_dir = write_files(
        tmp_path / "csv", {"a.csv": build_csv_text(records), "bad.csv": "x\n"}
    )
    workbooks = {
        "w/1.xlsx": xlsx(build_sheets([["Viejo"]])),
        "w/2.xlsx": xlsx(build_sheets([EQUATION_ROW] * 2)),
    }
    workbook_dir = write_files(tmp_path / "xlsx", workbooks | {"w/3.xlsx": b""})
    output_dir = tmp_path / "out"

    extend_catalog(
        catalog, workbook_dir, csv_dir, str(output_dir), built_at=timestamp_for_day(1)
    )
    added_df = catalog.facts().filter("origin <> 'catalog'")
    assert_same_rows(
        added_df.select("equation_application_id", *ORIGIN, "estado"),
        [(4, "csv", "a.csv", 2, "Sur "), (5, "xlsx", "w/2.xlsx", 3, "Norte")],
    )
    assert_same_rows(catalog.table("assignment_level"), [(1, "Propia"), (7, "Siete")])
    assert_same_rows(
        read_output(spark, str(output_dir), "run_log").drop("origin", "detail"),
        [
            ("w/1.xlsx", "superseded", "2 (Descripción)"),
            ("w/2.xlsx", "ok", "2 (Descripción)"),
            ("w/3.xlsx", "unreadable", None),
            ("a.csv", "ok", None),
            ("bad.csv", "missing_columns", None),
        ],
    )
    after_extend = snapshot_catalog(catalog)
    extend_catalog(
        catalog, workbook_dir, csv_dir, str(output_dir), built_at=timestamp_for_day(1)
    )
    assert (
        snapshot_catalog(catalog) == after_extend
        and catalog.metadata()["n_equation_application"] == "5"
    )
    assert pq.read_table(output_dir / "parquet_zstd").num_rows == 5
    sizes = pq.read_table(output_dir / "sizes").to_pydict()
    assert sorted(sizes["dataset"]) == ["catalog", "parquet_snappy", "parquet_zstd"]
    assert min(sizes["size_bytes"]) > 0


def test_workflow_resumes_and_rejects_corrupt_new_input(spark, tmp_path):
    row = ["NA", "0007", 'a "b", c', *EQUATION_ROW[3:]]
    workbooks = {
        "b.xlsx": xlsx(build_sheets([row, row])),
        "a.xlsx": xlsx(build_sheets()),
    }
    input_dir = write_files(tmp_path / "in", workbooks)
    output_dir = str(tmp_path / "out")

    def fail_stage(stage):
        return patch.object(workflow, stage, side_effect=InterruptedError)

    with stopped_before_writing("db_meta"):
        workflow.run_workflow(spark, input_dir, output_dir)
    with fail_stage("ingest_workbooks"), fail_stage("export_parquet"), pytest.raises(
        InterruptedError
    ):
        workflow.run_workflow(spark, input_dir, output_dir)
    with fail_stage("ingest_workbooks"), fail_stage("publish_catalog"):
        workflow.run_workflow(spark, input_dir, output_dir)
        next((tmp_path / "out/export/parquet_zstd").glob("part-*")).unlink()
        built_catalog = workflow.run_workflow(spark, input_dir, output_dir)
        with fail_stage("export_parquet"):
            workflow.run_workflow(spark, input_dir, output_dir)

    assert collect_states(built_catalog) == [(1, "Norte"), (2, "NA"), (3, "NA")]
    clean_df = read_output(spark, f"{output_dir}/ingest", "all_rows").select(
        *CLEAN_COLUMNS
    )
    assert_same_rows(built_catalog.table(FACT_TABLE).select(*CLEAN_COLUMNS), clean_df)
    for dataset in ("parquet_snappy", "parquet_zstd"):
        assert_same_rows(read_output(spark, f"{output_dir}/export", dataset), clean_df)

    # Simulate corruption: overwrite the input files with unreadable content.
    write_files(tmp_path / "in", dict.fromkeys(workbooks, b"PK"))
    with pytest.raises(ValueError, match="No record"):
        workflow.run_workflow(spark, input_dir, output_dir)
    assert len(collect_states(built_catalog)) == 3
