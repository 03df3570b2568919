"""End-to-end CLI tests, from workbook ingestion to inventory output."""

import pytest

from stemwood import cli
from stemwood.models.general_volume import VolumeModel
from stemwood.queries.registry import QUERIES
from stemwood.sources.outputs import read_output
from stemwood.sources.tables import table_path
from tests.builders import (
    DEFAULT_PLACE,
    PINE,
    change,
    create_df,
    measurement,
    build_sheets,
    write_files,
    xlsx,
)


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a function that runs a CLI command with paths resolved against tmp_path."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda command, *paths: cli.main(
        [command, *(str(tmp_path / path) for path in paths)]
    )


def test_pipeline_builds_inventory_from_workbooks(spark, tmp_path, run, capsys):
    correction = {
        **DEFAULT_PLACE,
        "nombrecientifico_apg_raw": PINE,
        "ecuacion_raw": "Diam/100",
    }
    tables = {
        "equation_changes": [change(1, 1, "upsert", when=1, **correction)],
        "tree_measurements": [measurement(1), measurement(2, tree_id=None)],
        "plots": [{"plot_id": 1, **DEFAULT_PLACE}],
    }
    for name, rows in tables.items():
        create_df(spark, name, rows).write.parquet(str(tmp_path / name))
    write_files(tmp_path, {"book.xlsx": xlsx(build_sheets())})

    run("ingest", "book.xlsx", "staged")
    run("build", "staged/clean_csv", "catalog")
    run("merge", "equation_changes", "catalog")
    run("inventory", "tree_measurements", "plots", "catalog", "out")

    assert "n_equation_application: 1" in capsys.readouterr().out
    inventory_df = read_output(spark, f"{tmp_path}/out", "inventory")
    assert inventory_df.select("volume_m3").collect() == [(0.3,)]
    assert (
        read_output(spark, f"{tmp_path}/out", "quarantine").first().reason == "no_tree"
    )


def test_missing_inputs_exit_with_error_message(run):
    with pytest.raises(SystemExit, match="does not exist"):
        run("ingest", "absent", "out")
    with pytest.raises(SystemExit, match="No catalog has been built"):
        run("export-csv", "absent", "out")


def test_queries_command_lists_every_query_with_description(run, capsys):
    run("queries")
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == QUERIES.keys()


def test_scan_and_check_report_unreadable_files(spark, tmp_path, run):
    write_files(tmp_path / "in", {"book.xlsx": xlsx(build_sheets()), "empty.xlsx": b""})
    run("scan", "in", "out")
    run("check", "in", "out")
    assert (
        read_output(spark, f"{tmp_path}/out", "unreadable").first().source_file
        == "empty.xlsx"
    )
    assert "ok: n_workbooks=1" in (tmp_path / "out" / "run_log.txt").read_text()
    assert not (tmp_path / "out" / "clean_csv").exists()


def test_fit_writes_equations_model_and_error_metrics(spark, tmp_path, run, data_dir):
    table_paths = (
        table_path(data_dir, name) for name in ("felled_trees", "plots", "taxon_names")
    )
    run("fit", *table_paths, "out")

    def read_fit_output(name):
        return read_output(spark, f"{tmp_path}/out", name)

    assert (
        read_fit_output("log_equations").count()
        == read_fit_output("power_equations").count()
        > 0
    )
    assert read_fit_output("not_converged").isEmpty()
    errors = read_fit_output("held_out_errors").first()
    assert errors.model_rmse_log < errors.plain_rmse_log
    assert not VolumeModel.load(
        spark, f"{tmp_path}/out/volume_model"
    ).corrections.isEmpty()
