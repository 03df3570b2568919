"""Impute missing tree heights from measured diameters."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stemwood.functions.conditions import all_positive
from stemwood.models.least_squares import (
    intercept,
    moment_aggregates,
    pooled_moment_aggregates,
    slope,
)
from stemwood.operators.frames import join_on
from stemwood.operators.measurements import (
    distinct_measurements,
    deduplicate_measurements,
)
from stemwood.workspace import materialize


@dataclass(frozen=True)
class HeightModels:
    """Linear regressions of ``ln(alt)`` on ``ln(diam)``: one per taxon and at most one pooled."""

    per_taxon: DataFrame
    pooled: DataFrame

    @classmethod
    def fit(cls, measurements: DataFrame, min_rows: int = 10) -> Self:
        """Fit the models on deduplicated measurements with a valid diameter and height."""
        valid_measurements = measurements.filter(all_positive("diam", "alt"))
        taxon_moments = materialize(
            deduplicate_measurements(valid_measurements, "taxon", "diam", "alt")
            .selectExpr("taxon", "ln(diam) AS d", "ln(alt) AS h")
            .groupBy("taxon")
            .agg(*moment_aggregates("d", "h"))
        )

        def fit_lines(moments: DataFrame, *keys: str) -> DataFrame:
            return (
                moments.selectExpr("*", f"{slope('d', 'h')} AS slope")
                .filter(f"n >= {min_rows} AND slope IS NOT NULL")
                .selectExpr(
                    *keys,
                    f"struct({intercept('h', d='slope')} intercept, slope, n) line",
                )
            )

        return cls(
            fit_lines(taxon_moments, "taxon"),
            fit_lines(taxon_moments.agg(*pooled_moment_aggregates("d", "h"))),
        )

    def predict(self, trees: DataFrame) -> DataFrame:
        """Add ``predicted_alt``, the ``model`` used, and its training row count ``n_training``."""
        line_sql = "coalesce(line, pooled)"
        return (
            join_on(trees, self.per_taxon, ["taxon"], "left")
            .withColumn("pooled", self.pooled.scalar())
            .selectExpr(
                *trees.columns,
                "nvl2(line, 'taxon', nvl2(pooled, 'pooled', 'none')) AS model",
                f"exp({line_sql}.intercept + {line_sql}.slope * ln(diam)) AS predicted_alt",
                f"{line_sql}.n AS n_training",
            )
        )

    def fill_heights(self, trees: DataFrame) -> DataFrame:
        """Replace missing or invalid ``alt`` values with the predicted height."""
        height = F.expr(f"IF({all_positive('alt')}, alt, predicted_alt)")
        return self.predict(trees).withColumn("alt", height).select(*trees.columns)


def impute_heights(measurements: DataFrame) -> DataFrame:
    """Predict a height for each measurement with a valid diameter but no valid height."""
    missing_height = measurements.filter(
        f"{all_positive('diam')} AND NOT {all_positive('alt')}"
    )
    trees = distinct_measurements(missing_height, "taxon", "diam")
    return HeightModels.fit(measurements).predict(trees).drop("taxon", "diam")
