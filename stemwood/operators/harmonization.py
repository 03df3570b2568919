"""Deduplicate each taxon's equations across sources and spelling variants."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stemwood.operators.catalog_audits import summarize_source_usage
from stemwood.operators.curves import find_equivalence_classes
from stemwood.operators.evaluation import with_formula_status
from stemwood.operators.formulas import distinct_formulas
from stemwood.operators.frames import exprs, join_on
from stemwood.operators.taxa import build_name_corrections
from stemwood.schemas import APPLICATION_ID, CATALOG_TAXON, PLACE
from stemwood.workspace import materialize, run_concurrently

_EQUATION_KEYS = ["taxon", "class_id"]


@dataclass(frozen=True)
class HarmonizedCatalog:
    """Applications that have a formula, each with its accepted taxon and equivalence class.

    A taxon is corrected to the closest listed name and then to the accepted one. Unmatched names
    are left unchanged, and null counts as a taxon. A class contains identical formula texts and
    all transitively equivalent formulas, including those linked through other taxa.
    """

    members: DataFrame

    @classmethod
    def of(cls, applications: DataFrame, taxon_names: DataFrame) -> Self:
        """Build the catalog, resolving each distinct name, formula and citation once."""
        raw_applications = applications.selectExpr(
            APPLICATION_ID,
            *PLACE,
            f"{CATALOG_TAXON} AS taxon",
            "ecuacion_raw",
            "fuente_clave",
        )
        name_corrections, classes, publications = run_concurrently(
            applications.sparkSession,
            lambda: build_name_corrections(raw_applications, taxon_names),
            lambda: find_equivalence_classes(applications),
            lambda: summarize_source_usage(applications).select(
                "fuente_clave", "publication_key"
            ),
        )
        formulas = (
            with_formula_status(distinct_formulas(applications))
            .filter("status <> 'missing_equation'")
            .join(classes, "formula_id", "left")
            .selectExpr(
                "ecuacion_raw", "status", "coalesce(class_id, formula_id) AS class_id"
            )
        )
        members = join_on(raw_applications, formulas, ["ecuacion_raw"])
        members = join_on(members, name_corrections, ["taxon"], "left")
        members = join_on(members, publications, ["fuente_clave"], "left").selectExpr(
            "* EXCEPT (taxon, accepted_name, fuente_clave)",
            f"taxon AS {CATALOG_TAXON}",
            "coalesce(accepted_name, taxon) AS taxon",
        )
        return cls(materialize(members))

    def library(self) -> DataFrame:
        """Return one row per taxon and class, with its smallest application id as ``equation_id``.

        Each row uses the most frequent formula text among its applications. Ties go to the first
        text in code point order.
        """
        spellings = (
            self.members.groupBy(*_EQUATION_KEYS, "ecuacion_raw", "status")
            .agg(*exprs(f"min({APPLICATION_ID}) AS first_id", "count(*) AS n"))
            .groupBy(*_EQUATION_KEYS)
            .agg(
                *exprs(
                    "min(first_id) AS equation_id",
                    "min(struct(-n, ecuacion_raw, status)) AS usual",
                    "sum(n) AS n_applications",
                    "count(*) AS n_spellings",
                )
            )
        )
        coverage = self.members.groupBy(*_EQUATION_KEYS).agg(
            *exprs(
                f"min({APPLICATION_ID}) AS equation_id",
                f"count(DISTINCT struct({', '.join(PLACE)})) AS n_places",
                "sort_array(collect_set(publication_key)) AS publication_keys",
            )
        )
        return spellings.join(coverage.drop(*_EQUATION_KEYS), "equation_id").select(
            *("equation_id", "taxon", "usual.ecuacion_raw", "usual.status"),
            *("n_applications", "n_spellings", "n_places", "publication_keys"),
        )

    def links(self) -> DataFrame:
        """Map each application to its ``equation_id``, keeping the raw taxon and formula."""
        equation_ids = self.members.groupBy(*_EQUATION_KEYS).agg(
            F.min(APPLICATION_ID).alias("equation_id")
        )
        joined = join_on(self.members, equation_ids, _EQUATION_KEYS, nulls_match=True)
        return joined.select(
            APPLICATION_ID, "equation_id", CATALOG_TAXON, "ecuacion_raw"
        )
