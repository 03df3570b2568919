"""Test full catalog audits using deliberately injected integrity violations."""

import pytest

from stemwood.cli import main
from stemwood.operators.integrity import audit_primary_keys, audit_tables
from stemwood.plans.audit import audit_catalog
from stemwood.plans.build import build_catalog_tables
from stemwood.plans.merge import merge_changes
from stemwood.schemas import FACT_TABLE, META_TABLE, PRIMARY_KEYS, ROW_COUNT_KEY
from stemwood.sources.catalog import Catalog
from stemwood.sources.outputs import read_output
from tests.builders import NBSP, application, change, create_df
from tests.comparing import assert_same_rows, assert_same_table, run_named_query

SQL_NAMES = ["facts", "levels", "sources", "metadata"]


def create_tables(spark, facts, levels=((1, "Propia"),), sources=(), metadata=None):
    if metadata is None:
        metadata = [(ROW_COUNT_KEY, str(len(facts)))]
    dfs = (
        create_df(spark, FACT_TABLE, facts),
        create_df(spark, "nivel_asignacion int, nivel_asignacion_desc string", levels),
        create_df(spark, "fuente_clave string, fuente_referencia string", sources),
        create_df(spark, "key string, value string", metadata),
    )
    return dict(zip(PRIMARY_KEYS, dfs, strict=True))


def read_files(directory):
    return {file: file.read_bytes() for file in directory.rglob("*") if file.is_file()}


def test_detects_null_and_duplicate_primary_keys_in_all_tables(spark):
    tables = create_tables(
        spark,
        facts=[application(key) for key in (1, 2, 2, 2, None)],
        levels=[(1, "Propia"), (1, "Own"), (2, None), (None, "?"), (None, "?")],
        sources=[("S1", "Pérez"), ("S1", "Pérez"), ("s1", "Pérez"), (None, None)],
        metadata=[
            ("built_at", "2020"),
            ("built_at", "2021"),
            ("csv_path", None),
            (None, "5"),
        ],
    )
    expected = [
        (FACT_TABLE, "equation_application_id", "2", "duplicate_key", 3),
        (FACT_TABLE, "equation_application_id", None, "null_key", 1),
        ("assignment_level", "nivel_asignacion", "1", "duplicate_key", 2),
        ("assignment_level", "nivel_asignacion", None, "null_key", 2),
        ("source_reference", "fuente_clave", "S1", "duplicate_key", 2),
        ("source_reference", "fuente_clave", None, "null_key", 1),
        (META_TABLE, "key", "built_at", "duplicate_key", 2),
        (META_TABLE, "key", None, "null_key", 1),
    ]
    assert_same_rows(audit_primary_keys(tables), expected)


def test_reports_each_fact_violation_by_id(spark, like_a_cluster):
    bounds = {
        "dbh_range_cm_raw": f" 5{NBSP}-\t40",
        "dbh_min_cm": 5.0,
        "dbh_max_cm": 40.0,
    }
    invalid_fields = {
        "nivel_asignacion": 9,
        "fuente_clave": "s1",
        "alt_min_m": float("nan"),
    }
    facts = [
        application(1, " 2 *  Altura", ecuacion_normalizada="2 * alt", **bounds),
        application(2, " ", ecuacion_normalizada=None, nivel_asignacion=None),
        application(3, height_range_m_raw="0-", alt_min_m=-0.0, fuente_clave="S1"),
        application(4, ecuacion_normalizada=None, **invalid_fields),
        application(5, **{**bounds, "dbh_max_cm": None}),
        application(5, **bounds),
        *[application(None, "DIAM")] * 2,
    ]
    metadata = [(ROW_COUNT_KEY, count) for count in ("8", "08", None)]
    tables = create_tables(
        spark, facts, sources=[("S1", None), (None, "?")], metadata=metadata
    )
    id_4_violations = ("orphan_level", "orphan_source", "stale_formula", "stale_bounds")
    expected = [
        *((FACT_TABLE, violation, "4", 1) for violation in id_4_violations),
        (FACT_TABLE, "stale_bounds", "5", 1),
        (FACT_TABLE, "duplicate_key", "5", 2),
        (FACT_TABLE, "stale_formula", None, 2),
        (FACT_TABLE, "null_key", None, 2),
        ("source_reference", "null_key", None, 1),
        (META_TABLE, "duplicate_key", ROW_COUNT_KEY, 3),
        (META_TABLE, "wrong_count", ROW_COUNT_KEY, 2),
    ]
    findings = audit_tables(tables)
    assert_same_rows(findings, expected)
    sql_tables = dict(zip(SQL_NAMES, tables.values(), strict=True))
    assert_same_table(findings, run_named_query("catalog_findings", **sql_tables))


def test_merged_catalog_passes_audit_and_files_are_unchanged(spark, tmp_path):
    catalog = Catalog(spark, str(tmp_path / "catalog"))
    catalog.publish(
        build_catalog_tables(create_df(spark, FACT_TABLE, map(application, (1, 2)))),
        "test",
    )
    upsert = change(
        1,
        3,
        "upsert",
        0,
        nivel_asignacion="7",
        ecuacion_raw="Altura",
        fuente_clave="S9",
    )
    merge_changes(
        catalog,
        create_df(spark, "equation_changes", [upsert, change(2, 1, "delete", 0)]),
    )
    files_before = read_files(tmp_path / "catalog")
    assert audit_catalog(spark, catalog.location, str(tmp_path / "audit")).isEmpty()
    assert read_files(tmp_path / "catalog") == files_before


def test_cli_writes_findings_for_plain_parquet_and_exits_with_error(spark, tmp_path):
    for name, table in create_tables(
        spark, [application(1, nivel_asignacion=4)]
    ).items():
        table.write.parquet(str(tmp_path / "plain [1]" / f"{name}.parquet"))
    with pytest.raises(
        SystemExit, match="equation_application: orphan_level in 1 rows"
    ):
        main(["audit", str(tmp_path / "plain [1]"), str(tmp_path)])
    findings = read_output(spark, str(tmp_path), "findings")
    assert_same_rows(findings, [(FACT_TABLE, "orphan_level", "1", 1)])


def test_error_lists_all_missing_tables_and_columns(spark, tmp_path):
    tables = create_tables(spark, [application(1)])
    tables[FACT_TABLE].drop("estado", "alt_max_m").write.parquet(
        str(tmp_path / FACT_TABLE)
    )
    tables[META_TABLE].toDF("key", "VALUE").write.parquet(str(tmp_path / META_TABLE))
    (tmp_path / "assignment_level").mkdir()
    with pytest.raises(ValueError) as exc_info:
        audit_catalog(spark, str(tmp_path), str(tmp_path / "audit"))
    assert str(exc_info.value).partition(": ")[2].split("; ") == [
        "table equation_application lacks estado, alt_max_m",
        "table assignment_level is missing",
        "table source_reference is missing",
        "table db_meta lacks value",
    ]
