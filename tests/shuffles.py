"""Measure shuffle size and generate forest data with plots and a catalog too large to broadcast."""

from contextlib import suppress
from pathlib import Path
from threading import Event, Thread

from stemwood.session import settings_in_force
from stemwood.sources.tables import table_path
from tests.builders import PINE

N_PLOTS, N_TREES = 2000, 60_000
SMALL_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "16k"}


def generate_measurements(spark, start_id, end_id):
    """Generate two measurements per tree, taken in different years."""
    return spark.range(start_id, end_id, numPartitions=2).selectExpr(
        "id AS measurement_id",
        "id DIV 2 AS tree_id",
        f"id DIV 30 % {N_PLOTS} AS plot_id",
        f"'{PINE}' AS taxon",
        "5 + pmod(hash(id), 900) / 10 AS diam",
        "2 + pmod(hash(-id), 400) / 10 AS alt",
        "timestamp_seconds(id * 97 + id % 2 * 40000000) AS measured_at",
        "timestamp_seconds(id) AS received_at",
        "string(NULL) AS remarks",
    )


def write_volume_inputs(spark, data_dir):
    """Write the input tables for the volume calculation and return the directory as a string."""
    locations_df = spark.range(N_PLOTS, numPartitions=1).selectExpr(
        "id",
        "'Norte' AS estado",
        "md5(string(id)) AS clave_umafor",
        "'1.1' AS cveecon4",
    )
    equation_exprs = [
        f"'{PINE}' AS nombrecientifico_apg_raw",
        "'0.01*diam*alt' AS ecuacion_raw",
    ]
    tables = {
        "tree_measurements": generate_measurements(spark, 0, N_TREES).union(
            generate_measurements(spark, 0, 200)
        ),
        "plots": locations_df.selectExpr(
            "* EXCEPT (id)", "id AS plot_id", "0.1D AS area_ha"
        ),
        "equation_application": locations_df.filter("id % 4 > 0").selectExpr(
            "* EXCEPT (id)", "id AS equation_application_id", *equation_exprs
        ),
        "taxon_names": spark.range(1).selectExpr(f"'{PINE}' AS taxon"),
    }
    for name, table in tables.items():
        table.write.parquet(table_path(str(data_dir), name))
    return str(data_dir)


def measure_shuffle_bytes(spark, action, settings=SMALL_BROADCAST_CONF):
    """Return the shuffle bytes written by running ``action`` and evaluating any DataFrame result."""
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()

    def list_shuffle_files():
        return {
            f
            for root in disk_manager.localDirsString()
            for f in Path(root).glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    file_sizes = {}
    finished = Event()

    def poll_shuffle_files():
        # Poll during the run, as Spark may delete shuffle files at any time after their last use.
        while True:
            is_final_poll = finished.wait(0.05)
            for file in list_shuffle_files() - existing_files - file_sizes.keys():
                with suppress(FileNotFoundError):
                    file_sizes[file] = file.stat().st_size
            if is_final_poll:
                return

    polling_thread = Thread(target=poll_shuffle_files)
    polling_thread.start()
    try:
        with settings_in_force(spark, settings):
            if (result_df := action()) is not None:
                result_df.write.format("noop").mode("overwrite").save()
    finally:
        finished.set()
        polling_thread.join()
    return sum(file_sizes.values())
