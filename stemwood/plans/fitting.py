"""Fit equations and the general volume model to felled trees, and save the results."""

from pyspark.sql import DataFrame

from stemwood.models.general_volume import VolumeModel, compute_prediction_errors
from stemwood.models.log_volume import fit_log_equations
from stemwood.models.power_volume import fit_power_equations
from stemwood.operators.measurements import usable_samples
from stemwood.sources.outputs import write_output

# Train/test split for the general model: hold out every fifth felled tree.
_IS_HELD_OUT = "sample_id % 5 = 0"


def write_log_equations(felled_trees: DataFrame, output_dir: str) -> DataFrame:
    """Write and return ``log_equations``: one per taxon with enough samples, with its ranges."""
    return write_output(fit_log_equations(felled_trees), output_dir, "log_equations")


def write_power_equations(felled_trees: DataFrame, output_dir: str) -> DataFrame:
    """Write and return ``power_equations``, and report unconverged fits in ``not_converged``."""
    fits = write_output(
        fit_power_equations(felled_trees), output_dir, "power_equations"
    )
    write_output(fits.filter("NOT converged"), output_dir, "not_converged")
    return fits


def train_volume_model(
    felled_trees: DataFrame, plots: DataFrame, taxon_names: DataFrame, output_dir: str
) -> DataFrame:
    """Train and save ``volume_model``, with its ``held_out`` predictions and ``held_out_errors``.

    Returns the predictions. Use `VolumeModel.load` to reload the model and score standing trees.
    """
    samples = usable_samples(felled_trees)
    model = VolumeModel.fit(samples.filter(f"NOT {_IS_HELD_OUT}"), plots, taxon_names)
    saved_model = model.save(f"{output_dir}/volume_model")
    predictions = saved_model.predict(samples.filter(_IS_HELD_OUT), plots)
    held_out = write_output(predictions, output_dir, "held_out")
    write_output(compute_prediction_errors(held_out), output_dir, "held_out_errors")
    return held_out
