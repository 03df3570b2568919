"""Generate small tables with many edge-case values, ties, duplicates and skewed keys.

All data is synthetic, and the malformed cells and records are intentional.
"""

import math
import random

import pyarrow.parquet as pq

from stemwood.schemas import CLEAN_COLUMNS, EQUATIONS_SHEET, REQUIRED_COLUMNS
from stemwood.sources.tables import TABLE_SCHEMAS, table_path
from tests import builders
from tests.arithmetic import inject_typo, random_formula
from tests.builders import ACUTE, BOM, NBSP, timestamp_for_day

NOT_FINITE = [None, math.nan, math.inf, -math.inf]
STATES = ["Norte", "Norte", "Norte", "Sur", "norte", "", None]
UNITS = ["0101", "0101", "0101", "101", None]
REGIONS = ["1.1", "1.1", "1.1", "2.2", None]
TAXA = [
    *["Pinus alba"] * 5,
    "Pinus alta",
    "Abies nigra",
    "Abies vetus",
    "Quercus rubra",
]
FIELD_TAXA = [
    *TAXA,
    "pinus  ALBA ",
    f"Pi{ACUTE}nus alba",
    "Pinus alda",
    "Abies",
    "",
    NBSP,
    None,
]
LABELS = [
    "Pérez (1990)",
    f"PE{ACUTE}REZ, 1990",
    'a "b", c\\',
    " two\nlines ",
    "NA",
    "—",
    "",
    None,
]
LEVELS = ["1", "1", "2", " 2.0", "3.7", "-0.5", "1e2", "1e12", "2,0", "5d", "", None]
RANGES = [
    "5-50",
    "10 - 30",
    "-5",
    "5--10",
    "1-2-3",
    "7,5-40",
    "N/A",
    "na",
    "12",
    "1e999-4",
    None,
]
SOURCES = ["S1", "S1", "S2", " S1\t", "s1", "NA", "", None]
FORMULAS = [
    "0.00006*Potencia(Diam,1.98)*Potencia(Alt,0.84)",
    "Exp(-9.7211659957 + 1.98*Ln(DN) + 0.84*Ln(Altura))",
    "exp(1+2*ln(diam)+1*ln(alt))",
    "1e999*pow(diam,2)*pow(alt,1)",
    "0.01*Diam",
    "diam/100",
    "0.02*diam-0.5",
    "1/(alt-20)",
    "2-diam/100",
    "Raiz (Diámetro)*np.ln(2)",
    "LOG(diam)^2+x_1",
    " ",
    None,
]


def generate_edge_case_rows(seed):
    """Return random rows for each input table, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice
    formulas = FORMULAS * 3 + [random_formula(rng) for _ in range(12)]
    formulas += [inject_typo(rng, random_formula(rng)) for _ in range(4)]

    def make_location():
        return [choice(STATES), choice(UNITS), choice(REGIONS)]

    def make_size(low, high):
        valid_values = [
            float(rng.randrange(low, high, 5)),
            round(rng.uniform(low, high), 1),
        ] * 12
        return choice([*valid_values, 0.0, -9.0, *NOT_FINITE])

    def make_sheet_row():
        if rng.random() < 0.1:
            return [None, "", NBSP, choice(FIELD_TAXA), *[None] * 6]
        keys = [
            choice(LEVELS),
            choice(["E1", " E2", None]),
            choice(formulas),
            choice(SOURCES),
        ]
        return [
            *make_location(),
            choice(FIELD_TAXA),
            *keys,
            choice(RANGES),
            choice(RANGES),
        ]

    def make_lookup_sheet(headers, columns):
        column_order = rng.sample(range(len(headers)), len(headers))
        rows = [
            headers,
            *([choice(values) for values in columns] for _ in range(rng.randrange(9))),
        ]
        return [[row[i] for i in column_order] for row in rows]

    def make_workbook(shared_rows):
        rows = [
            row[: choice([10, 10, 10, 7])] for row in shared_rows if rng.random() < 0.9
        ]
        rows += [
            make_sheet_row() + choice([[], [], [None, " "], [], [], [], ["stray"]])
        ]
        level_headers = [
            "Nivel de asignación",
            choice(["Nivel", None, "DESCRIP."]),
            "Descripción",
        ]
        reference_headers = [
            "Fuente",
            "Referencia",
            choice([None, "Año", "Año", "Año", "Fuente"]),
        ]
        sheets = builders.build_sheets(
            rows,
            [
                ["Título"],
                *make_lookup_sheet(
                    level_headers, [LEVELS, choice([LEVELS, [None]]), LABELS]
                ),
            ],
            make_lookup_sheet(reference_headers, [SOURCES, LABELS, LEVELS]),
        )
        return choice([sheets] * 12 + [{EQUATIONS_SHEET: rows}, {"Hoja1": [[]]}])

    def make_staging_csv():
        header = choice(
            [CLEAN_COLUMNS, REQUIRED_COLUMNS[::-1], [*CLEAN_COLUMNS, "x", "estado"]]
        )
        header = choice([header] * 6 + [header[1:], []])
        values = {
            "nivel_asignacion": LEVELS,
            "dbh_min_cm": LEVELS,
            "fuente_clave": SOURCES,
        }
        values |= {"ecuacion_normalizada": formulas, "clave_umafor": UNITS}
        n_records = choice([0, 9, 9])
        records = [
            [choice(values.get(name, LABELS)) for name in header]
            for _ in range(n_records)
        ]
        corrupted = [
            choice([record] * 8 + [record[:3], [*record, ""], []]) for record in records
        ]
        return choice(["", BOM]) + builders.build_csv_text(
            corrupted, header, choice(["\n", "\r\n"])
        )

    def make_application_row():
        formula = choice(formulas)
        key = choice([None, *(f"E{n}" for n in range(60))])
        normalized = choice([formula, formula, None, f"f{rng.randrange(90)}"])
        bounds = [
            "5-50",
            make_size(5, 35),
            make_size(20, 70),
            choice(RANGES),
            make_size(5, 15),
            make_size(10, 45),
        ]
        labels = ["VRTAcc_m3", "ok", None, choice(LABELS), choice(LABELS)]
        keys = [choice([1, 2, 10, None]), key, choice(SOURCES)]
        return [
            *make_location(),
            choice([*TAXA, None]),
            *keys,
            formula,
            normalized,
            *bounds,
            *labels,
        ]

    def make_timestamp():
        return timestamp_for_day(
            choice([0, 200, 365, 366, 731, 900]), seconds=choice([0, 0, -1, 3600])
        )

    def make_measurement_row():
        tree_id = choice([None, 1, 1, *range(40)])
        plot_id = choice([None, 1, 1, 1, 1, *range(34)])
        timestamps = [
            choice([None, *(make_timestamp() for _ in range(15))]),
            timestamp_for_day(choice([7, 207, 950])),
        ]
        return [
            tree_id,
            plot_id,
            choice(FIELD_TAXA),
            make_size(5, 170),
            make_size(5, 40),
            *timestamps,
            choice(LABELS),
        ]

    def make_felled_tree_row():
        return [
            rng.randrange(34),
            choice(FIELD_TAXA),
            make_size(5, 90),
            make_size(5, 40),
            make_size(1, 9),
            None,
        ]

    def make_change_row():
        operation = choice(["upsert", "upsert", "upsert", "delete", "Upsert", "review"])
        return [
            choice([3, 3, rng.randrange(170), rng.randrange(170)]),
            operation,
            make_timestamp(),
            make_timestamp(),
        ]

    def make_rows_with_ids(row_factory, n_rows, n_duplicates=0):
        rows = [(row_id, *row_factory()) for row_id in range(1, n_rows + 1)]
        return rng.sample(
            rows + rng.choices(rows, k=n_duplicates), n_rows + n_duplicates
        )

    shared_rows = [make_sheet_row() for _ in range(12)]
    folders = ["", "a/", "a/", "a/b/"]
    workbooks = {
        f"{choice(folders)}{n}.xlsx": make_workbook(shared_rows) for n in range(30)
    }
    contents = {name: builders.xlsx(sheets) for name, sheets in workbooks.items()} | {
        "cut.xlsx": b"PK"
    }
    application_rows = [make_application_row() for _ in range(120)]
    synonym_chain = [
        (f"Cadena {n:03d}x{n:03d}", f"Cadena {n + 1:03d}x{n + 1:03d}", None)
        for n in range(9)
    ]
    return {
        "workbook_files": [
            (name, make_timestamp(), content) for name, content in contents.items()
        ],
        "sheet_rows": builders.build_grid_rows(workbooks),
        "staging_files": [
            (f"{choice('aZé')}{n}.csv", make_timestamp(), make_staging_csv())
            for n in range(20)
        ],
        "equation_application": make_rows_with_ids(
            lambda: choice(application_rows), 150
        ),
        "equation_changes": make_rows_with_ids(
            lambda: make_change_row() + make_sheet_row(), 70, 9
        ),
        "plots": make_rows_with_ids(
            lambda: [
                *make_location(),
                choice([0.04, 0.1] * 6 + [0.0, *NOT_FINITE]),
                900,
            ],
            30,
        ),
        "tree_measurements": make_rows_with_ids(make_measurement_row, 700, 60),
        "felled_trees": make_rows_with_ids(make_felled_tree_row, 200),
        "taxon_names": [
            *(
                (name, None, "Pinaceae")
                for name in ("Pinus alba", "PINUS ALBA", "Abies nigra")
            ),
            *[("Abies vetus", "Pinus alta", None), ("Pinus alta", "Pinus alba", None)],
            *[("Quercus rubra", "Ab", None), ("Ab", "Ab", None), *synonym_chain],
        ],
    }


def write_tables(spark, data_dir, rows_by_table):
    """Write each input table to ``data_dir`` as Parquet; tables without rows are written empty."""
    for name in TABLE_SCHEMAS:
        table = builders.create_df(spark, name, rows_by_table.get(name, [])).toArrow()
        pq.write_table(table, table_path(str(data_dir), name))
    return str(data_dir)
