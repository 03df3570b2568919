"""A single volume model for all taxa, including rare and unknown ones.

The model is a baseline power equation with log-scale corrections for family, genus, species,
ecoregion and plot. Corrections with fewer samples are shrunk further toward 0, so a rare taxon
relies mostly on its genus and family, and an unknown one falls back to the baseline equation.
"""

from dataclasses import dataclass, fields
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stemwood.functions.text import canonical_text
from stemwood.models.least_squares import (
    intercept,
    moment_aggregates,
    regression_slopes_sql,
)
from stemwood.models.log_volume import log_transform_samples
from stemwood.operators.frames import exprs, join_on, union_all
from stemwood.operators.measurements import locate
from stemwood.sources.outputs import read_output, write_output
from stemwood.workspace import checkpoint, materialize, run_concurrently

# Each factor is fitted to the residuals left by the preceding factors.
FACTORS = ("family", "genus", "species", "cveecon4", "plot")

# The sample size at which a correction is shrunk by half.
SHRINKAGE_TREES = 3

# Each tree's log-scale residual is clipped to this magnitude.
MAX_RESIDUAL = 0.7

_BASELINE_LOG_VOLUME_SQL = "equation.a + equation.b * ln(diam) + equation.c * ln(alt)"


def _clamped_volume_sql(log_volume: str) -> str:
    """Build SQL for a volume that stays finite and positive, even for extreme tree sizes."""
    return f"exp(sign({log_volume}) * least(abs({log_volume}), 700))"


def _with_factors(
    trees: DataFrame, equation: DataFrame, families: DataFrame
) -> DataFrame:
    enriched = trees.withColumns(
        {"species": canonical_text("taxon"), "equation": equation.scalar()}
    )
    return join_on(enriched, families, ["species"], "left").selectExpr(
        "*", "substring_index(species, ' ', 1) AS genus", "string(plot_id) AS plot"
    )


@dataclass(frozen=True)
class VolumeModel:
    """The baseline ``equation``, a ``families`` lookup by taxon, and per-factor ``corrections``."""

    equation: DataFrame
    families: DataFrame
    corrections: DataFrame

    @classmethod
    def fit(
        cls, felled_trees: DataFrame, plots: DataFrame, taxon_names: DataFrame
    ) -> Self:
        """Fit to felled trees, using a cylinder's exponents if the fit is underdetermined."""
        samples = log_transform_samples(felled_trees)
        b, c = regression_slopes_sql("d", "h", "v")
        equation = checkpoint(
            samples.agg(*moment_aggregates("d", "h", "v"))
            .selectExpr("*", f"coalesce({b}, 2) AS b", f"coalesce({c}, 1) AS c")
            .selectExpr(
                f"struct({intercept('v', d='b', h='c')} AS a, b, c) AS equation"
            )
        )
        families = taxon_names.groupBy(canonical_text("taxon").alias("species")).agg(
            F.expr("min(familia) AS family")
        )
        residual = f"least(greatest(v - ({_BASELINE_LOG_VOLUME_SQL}), -{MAX_RESIDUAL}), {MAX_RESIDUAL})"
        residual_sums = materialize(
            _with_factors(locate(samples, plots), equation, families)
            .groupBy(*FACTORS)
            .agg(*exprs("count(*) AS n", f"sum({residual}) AS unexplained"))
        )
        shrunk_mean = F.expr(
            f"sum(unexplained) / (sum(n) + {SHRINKAGE_TREES}) AS correction"
        )
        corrections = []
        for factor in FACTORS:
            factor_corrections = materialize(
                residual_sums.filter(f"{factor} <> ''").groupBy(factor).agg(shrunk_mean)
            )
            corrections.append(
                factor_corrections.selectExpr(
                    f"'{factor}' AS factor", f"{factor} AS name", "correction"
                )
            )
            residual_sums = join_on(
                residual_sums, factor_corrections, [factor], "left"
            ).selectExpr(
                *FACTORS,
                "n",
                "unexplained - n * coalesce(correction, 0) AS unexplained",
            )
        return cls(equation, families, union_all(corrections))

    def save(self, folder: str) -> Self:
        """Write the model as three Parquet tables and return a model backed by them."""
        writes = (
            partial(write_output, table, folder, name)
            for name, table in vars(self).items()
        )
        return VolumeModel(*run_concurrently(self.equation.sparkSession, *writes))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a model written by `save`."""
        return cls(*(read_output(spark, folder, field.name) for field in fields(cls)))

    def predict(self, trees: DataFrame, plots: DataFrame) -> DataFrame:
        """Add ``predicted_volume_m3`` and the uncorrected baseline ``plain_volume_m3``.

        Requires ``plot_id``, ``taxon`` and the size columns, which felled and standing trees share.
        """
        scored = _with_factors(locate(trees, plots), self.equation, self.families)
        for factor in FACTORS:
            factor_corrections = self.corrections.filter(f"factor = '{factor}'")
            lookup = factor_corrections.selectExpr(
                f"name AS {factor}", f"correction AS by_{factor}"
            )
            scored = join_on(scored, lookup, [factor], "left")
        corrections = " + ".join(f"coalesce(by_{factor}, 0)" for factor in FACTORS)
        return scored.selectExpr(
            *trees.columns,
            f"{_clamped_volume_sql(f'{_BASELINE_LOG_VOLUME_SQL} + {corrections}')} AS predicted_volume_m3",
            f"{_clamped_volume_sql(_BASELINE_LOG_VOLUME_SQL)} AS plain_volume_m3",
        )


def compute_prediction_errors(scored: DataFrame) -> DataFrame:
    """Compute the root mean square of ``ln(predicted / measured)`` for the model and baseline."""
    return scored.selectExpr(
        "count(*) AS n_samples",
        "sqrt(avg(pow(ln(predicted_volume_m3 / measured_volume_m3), 2))) AS model_rmse_log",
        "sqrt(avg(pow(ln(plain_volume_m3 / measured_volume_m3), 2))) AS plain_rmse_log",
    )
