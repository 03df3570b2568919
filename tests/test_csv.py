"""Tests for reading staged CSV files in varied formats and for lossless CSV round trips."""

import csv
import io
import math
import random

import pytest
from pyspark.errors import AnalysisException

from stemwood.operators.cleaning import require_columns
from stemwood.plans.export import export_catalog_csv
from stemwood.schemas import CLEAN_COLUMNS, REQUIRED_COLUMNS
from stemwood.session import settings_in_force
from stemwood.sources.formats import read_clean_csv, write_clean_csv
from stemwood.sources.staging import StagedFiles
from stemwood.sources.tables import load_table
from tests.builders import (
    BOM,
    NBSP,
    application,
    build_csv_text,
    timestamp_for_day,
    create_df,
    write_files,
)
from tests.comparing import assert_same_rows

TEXT_COLUMNS = ["estado", "clave_umafor", "fuente_referencia"]


def edge_case_texts(seed, count):
    """Generate random three-column text rows that exercise CSV quoting and escaping."""
    rng = random.Random(seed)
    fragments = [
        '"',
        '""',
        ",",
        "\n",
        "\r",
        "\r\n",
        "\\",
        " ",
        "\t",
        "#",
        "NA",
        "007",
        "ñ",
        NBSP,
        "'",
    ]
    return [
        tuple(
            "".join(rng.choices(fragments, k=rng.randrange(5))) or None
            for _ in TEXT_COLUMNS
        )
        for _ in range(count)
    ]


def staged(spark, files):
    rows = [(name, timestamp_for_day(0), content) for name, content in files.items()]
    return StagedFiles.from_table(create_df(spark, "staging_files", rows))


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_staged_text_is_read_unchanged(spark, tmp_path, line_end):
    texts = edge_case_texts(1, 400)
    records = [dict(zip(TEXT_COLUMNS, row, strict=True)) for row in texts]
    content = BOM + build_csv_text(records, line_end=line_end)
    expected = [
        ("a [1]+ 5%.csv", record_no, *row)
        for record_no, row in enumerate(texts, start=1)
    ]
    files = {expected[0][0]: content}
    csv_dir = write_files(tmp_path, files)

    def assert_text_preserved(source):
        assert_same_rows(
            source.records().select("csv_path", "record_no", *TEXT_COLUMNS), expected
        )

    assert_text_preserved(staged(spark, files))
    assert_text_preserved(StagedFiles.from_location(spark, csv_dir))
    with settings_in_force(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        assert_text_preserved(
            StagedFiles.from_location(spark, csv_dir, max_whole_bytes=100)
        )


@pytest.mark.parametrize("max_whole_bytes", [1, 1 << 20])
def test_malformed_files_and_records_are_quarantined(spark, tmp_path, max_whole_bytes):
    valid_record = {"estado": "Norte", "nivel_asignacion": " 3.7"}
    valid_record |= {"dbh_min_cm": "12,5", "dbh_max_cm": "1e2"}
    # Synthetic files covering each kind of malformed input.
    files = {
        "mixed.csv": f"{BOM}\n"
        + build_csv_text([["short"], [], valid_record, [""] * 22, [""], valid_record]),
        "reordered.csv": build_csv_text(
            [valid_record], ["extra", *REQUIRED_COLUMNS[::-1]]
        ).rstrip(),
        "miscased.csv": build_csv_text(
            [valid_record], ["Estado", *CLEAN_COLUMNS[1:-1]]
        ),
        "header.csv": build_csv_text([]),
        "empty.csv": "",
        "blank.csv": "\r\n\n\n",
    }
    source = StagedFiles.from_location(
        spark, write_files(tmp_path, files), max_whole_bytes
    )
    assert_same_rows(
        source.checks(),
        [
            ("mixed.csv", True, None, 5, 3),
            ("reordered.csv", True, None, 1, 0),
            ("miscased.csv", False, "estado, fuente_referencia", None, None),
            ("header.csv", True, None, 0, 0),
            ("empty.csv", False, ", ".join(REQUIRED_COLUMNS), None, None),
            ("blank.csv", False, ", ".join(REQUIRED_COLUMNS), None, None),
        ],
    )
    loaded_keys = [("mixed.csv", 2), ("mixed.csv", 5), ("reordered.csv", 1)]
    assert_same_rows(
        source.records().select(
            "csv_path", "record_no", *valid_record, "ecuacion_numpy"
        ),
        [(*key, "Norte", 3, None, 100.0, None) for key in loaded_keys],
    )
    assert_same_rows(
        source.quarantine().select("csv_path", "record_no", "reason"),
        [("mixed.csv", record_no, "wrong_field_count") for record_no in (1, 3, 4)]
        + [
            (f"{name}.csv", 0, "missing_columns")
            for name in ("miscased", "empty", "blank")
        ],
    )


def test_whole_file_and_split_reads_match(spark, tmp_path, like_a_cluster):
    header = build_csv_text([], line_end="\n")
    empty_fields = "," * 20
    # Simulate corruption: stray and unclosed quotes, truncation between CR and LF, and fuzzed content.
    files = {
        "stray.csv": header
        + f'tubo 5" dn{empty_fields}\n'
        + f"Norte{empty_fields}\n" * 999,
        "unclosed.csv": header
        + f'"a\nb"{empty_fields}\n"open{empty_fields}\n'
        + f'""{empty_fields}\r\n' * 50,
        "cut.csv": f"{BOM}{header}Sur{empty_fields}\r",
        "blank.csv": "\n\r\n",
    }
    rng = random.Random(3)
    fragments = [
        '"',
        '"',
        '""',
        ",",
        ',"',
        '",',
        "\n",
        "\n",
        "\r\n",
        "\r",
        "x",
        f"{empty_fields}\n",
    ]
    for file_index in range(40):
        body = "".join(rng.choices(fragments, k=rng.randrange(150)))
        files[f"{file_index}.csv"] = (
            rng.choice(["", BOM]) + header * (file_index % 8 > 0) + body
        )
    csv_dir = write_files(tmp_path, files)

    whole_file_source = StagedFiles.from_location(spark, csv_dir)
    with settings_in_force(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        assert_same_rows(
            StagedFiles.from_location(spark, csv_dir, 0).lines, whole_file_source.lines
        )
    record_counts = dict(
        whole_file_source.records().groupBy("csv_path").count().collect()
    )
    assert (
        record_counts["stray.csv"],
        record_counts["unclosed.csv"],
        record_counts["cut.csv"],
    ) == (1000, 52, 1)


def test_staging_table_is_scanned_once(spark, data_dir, capsys):
    StagedFiles.from_table(
        load_table(spark, data_dir, "staging_files")
    ).records().explain()
    assert capsys.readouterr().out.count("FileScan") == 1


def test_first_duplicate_column_is_used_and_unclosed_quote_affects_only_its_file(spark):
    duplicate_column_csv = build_csv_text(
        [["first", *[""] * 20, "second"]], [*CLEAN_COLUMNS, "estado"]
    )
    # Simulate corruption: an unclosed quote.
    source = staged(
        spark, {"a": build_csv_text([]) + 'x,"cut off', "b": duplicate_column_csv}
    )
    assert_same_rows(source.records().select("csv_path", "estado"), [("b", "first")])


def test_missing_directory_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        StagedFiles.from_location(spark, str(tmp_path / "absent"))


def test_written_csv_round_trips_with_spark_and_stdlib_readers(spark, tmp_path):
    texts = [*edge_case_texts(2, 600), ("x" * 100_000, None, "\0")]
    df = create_df(spark, ", ".join(f"{name} string" for name in TEXT_COLUMNS), texts)
    write_clean_csv(df.repartition(3), str(tmp_path / "csv"))

    assert_same_rows(read_clean_csv(spark, str(tmp_path / "csv"), TEXT_COLUMNS), texts)
    file_contents = [
        path.read_bytes().decode() for path in (tmp_path / "csv").glob("*.csv")
    ]
    parsed_files = [
        list(csv.reader(io.StringIO(text, newline=""))) for text in file_contents
    ]
    assert [rows[0] for rows in parsed_files] == [TEXT_COLUMNS] * 3
    assert_same_rows(
        [[field or None for field in row] for rows in parsed_files for row in rows[1:]],
        texts,
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_clean_csv(df, str(tmp_path / "csv"))


def test_exported_catalog_can_be_restaged(spark, tmp_path):
    rows = [
        application(1, "Raiz  (diam)", estado="", dbh_min_cm=math.inf, dbh_max_cm=1e-7),
        application(2, None, fuente_referencia='a "b",\r\nc\r', alt_min_m=math.nan),
    ]
    export_catalog_csv(
        create_df(spark, "equation_application", [application(9)]), str(tmp_path)
    )
    exported_df = export_catalog_csv(
        create_df(spark, "equation_application", rows), str(tmp_path)
    )
    assert_same_rows(
        exported_df.select(
            "ecuacion_numpy", "estado", "dbh_min_cm", "dbh_max_cm", "alt_min_m"
        ),
        [("np.sqrt(diam)", None, None, 1e-7, None), (None, "Norte", None, None, None)],
    )
    restaged_df = StagedFiles.from_location(spark, str(tmp_path / "csv")).records()
    assert_same_rows(
        restaged_df.select(*CLEAN_COLUMNS), exported_df.select(*CLEAN_COLUMNS)
    )


def test_required_columns_are_matched_exactly(spark):
    df = create_df(spark, "Estado string, clave_umafor string", [])
    assert require_columns(df, ["clave_umafor"]) is df
    with pytest.raises(ValueError, match="absent: estado, cveecon4, nombre"):
        require_columns(df)
