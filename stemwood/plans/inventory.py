"""Build an inventory from raw field measurements, and estimate volumes for the trees it excludes."""

from pyspark.sql import DataFrame

from stemwood.functions.conditions import all_positive
from stemwood.models.heights import HeightModels
from stemwood.operators.frames import join_on
from stemwood.operators.inventory import tree_inventory
from stemwood.operators.measurements import (
    join_tree_locations,
    get_rejected_measurements,
)
from stemwood.operators.taxa import build_name_corrections
from stemwood.operators.volumes import CompiledEquations
from stemwood.schemas import APPLICATION_ID, PLACE
from stemwood.sources.formats import write_parquet
from stemwood.sources.outputs import publishing, read_output, write_output
from stemwood.workspace import materialize, releasing_intermediates, run_concurrently


def quarantine_measurements(
    measurements: DataFrame, plots: DataFrame, output_dir: str
) -> DataFrame:
    """Write and return ``quarantine``: the full rejected records with their rejection reasons."""
    return write_output(
        get_rejected_measurements(measurements, plots), output_dir, "quarantine"
    )


def build_inventory(
    measurements: DataFrame, plots: DataFrame, applications: DataFrame, output_dir: str
) -> DataFrame:
    """Overwrite the ``inventory`` and ``quarantine`` outputs, and return the inventory."""
    spark = measurements.sparkSession
    with (
        releasing_intermediates(spark),
        publishing(spark, output_dir, ["inventory", "quarantine"]) as (
            inventory_path,
            quarantine_path,
        ),
    ):
        inventory, _ = run_concurrently(
            spark,
            lambda: write_parquet(
                tree_inventory(measurements, plots, applications), inventory_path
            ),
            lambda: write_parquet(
                get_rejected_measurements(measurements, plots), quarantine_path
            ),
        )
    return read_output(spark, output_dir, "inventory", inventory.schema)


def recover_volumes(
    measurements: DataFrame,
    plots: DataFrame,
    applications: DataFrame,
    taxon_names: DataFrame,
) -> DataFrame:
    """Estimate missing tree volumes using accepted taxon names and imputed heights."""
    equations, height_models, name_corrections = run_concurrently(
        measurements.sparkSession,
        lambda: CompiledEquations.distinct(applications).checkpointed(),
        lambda: HeightModels.fit(measurements),
        lambda: materialize(build_name_corrections(measurements, taxon_names)),
    )
    unmatched = equations.unserved(
        join_tree_locations(measurements.filter(all_positive("diam")), plots)
    )
    corrected = join_on(
        height_models.fill_heights(unmatched), name_corrections, ["taxon"], "left"
    ).selectExpr(
        "measurement_id",
        *PLACE,
        "coalesce(accepted_name, taxon) AS taxon",
        "diam",
        "alt",
    )
    return equations.choose(corrected, ["measurement_id", "taxon", "alt"]).selectExpr(
        "measurement_id",
        "taxon AS used_taxon",
        "alt AS used_alt",
        APPLICATION_ID,
        "volume_m3",
    )
