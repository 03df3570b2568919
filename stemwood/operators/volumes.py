"""Join trees to equations by place and taxon, and select one volume per tree.

*Trees* are rows with a place, ``taxon``, ``diam`` and ``alt``. Plots and the catalog both grow with
the data, so neither gets a broadcast hint, and Spark splits the join partition of a skewed place
and taxon.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stemwood.functions.conditions import all_positive, in_applicability_range
from stemwood.operators.evaluation import FormulaEvaluator
from stemwood.operators.frames import (
    hint_shuffle_hash,
    exprs,
    join_on,
    with_columns_evaluated_once,
)
from stemwood.schemas import (
    APPLICATION_ID,
    BOUNDS,
    CATALOG_TAXON,
    PLACE,
    PLACE_AND_TAXON,
)
from stemwood.workspace import checkpoint

SITE_KEY = [*PLACE, "taxon"]

# Applications with equal values in these columns produce the same result for every tree.
EQUATION_COLUMNS = [*PLACE_AND_TAXON, "ecuacion_raw", *BOUNDS]

IS_CANDIDATE = "volume_m3 > 0"


def best_candidate_sql(column: str, among: str = "true") -> str:
    """Return a SQL aggregate that selects ``column`` from a tree's best candidate equation.

    Candidates produce a positive volume. Those whose ranges cover the tree are preferred, and ties
    are broken by the lowest application id. Assignment levels are labels and do not affect ranking.
    """
    aggregates = (
        f"min_by({column}, IF({IS_CANDIDATE} AND {among} AND {range_check}, {APPLICATION_ID}, NULL))"
        for range_check in ("in_range", "true")
    )
    return f"coalesce({', '.join(aggregates)})"


@dataclass(frozen=True)
class CompiledEquations:
    """Applications whose formulas are validated and ready to be evaluated for any trees."""

    rows: DataFrame
    evaluator: FormulaEvaluator

    @classmethod
    def of(
        cls,
        applications: DataFrame,
        *extra_cols: str,
        evaluator: FormulaEvaluator | None = None,
    ) -> Self:
        """Compile every application, passing its id and ``extra_cols`` through to the results."""
        rows = applications.selectExpr(
            APPLICATION_ID, *EQUATION_COLUMNS, *extra_cols, "1L n_copies"
        )
        return cls._prepared(
            rows, evaluator or FormulaEvaluator.tuned_for(applications)
        )

    @classmethod
    def distinct(
        cls,
        applications: DataFrame,
        *extra_cols: str,
        evaluator: FormulaEvaluator | None = None,
        labels: Sequence[str] = (),
    ) -> Self:
        """Like `of`, but collapse duplicates into one row with their lowest id and ``n_copies``.

        Each tree then joins to an equation once, however many ids it appears under. Duplicates may
        differ in the ``labels`` columns; the values from the lowest id are kept.
        """
        rows = applications.groupBy(*EQUATION_COLUMNS, *extra_cols).agg(
            *exprs(
                f"min({APPLICATION_ID}) AS {APPLICATION_ID}", "count(*) AS n_copies"
            ),
            *(F.min_by(name, APPLICATION_ID).alias(name) for name in labels),
        )
        return cls._prepared(
            rows, evaluator or FormulaEvaluator.tuned_for(applications)
        )

    @classmethod
    def _prepared(cls, rows: DataFrame, evaluator: FormulaEvaluator) -> Self:
        prepared = evaluator.prepare(rows.withColumnRenamed(CATALOG_TAXON, "taxon"))
        return cls(prepared.drop("ecuacion_raw"), evaluator)

    def checkpointed(self) -> Self:
        """Return a checkpointed copy, so the equations are compiled once and can be reused."""
        return replace(self, rows=checkpoint(self.rows))

    def evaluate(
        self,
        trees: DataFrame,
        on: Sequence[str] = tuple(SITE_KEY),
        how: str = "left",
        condition: str = "true",
    ) -> DataFrame:
        """Return one row per tree-equation match with ``status``, ``volume_m3`` and ``in_range``.

        The join uses the keys in ``on`` and the SQL ``condition``. The status is ``ok``,
        ``undefined``, ``unsupported``, ``missing_equation``, or ``no_equation`` for an unmatched
        tree in a left join.
        """
        equations = self.rows.drop(*(name for name in SITE_KEY if name not in on))
        joined = join_on(trees, equations, on, how, condition=condition)
        return self.evaluator.with_volume(joined).selectExpr(
            f"* EXCEPT (status, volume_m3, {', '.join(BOUNDS)})",
            """IF(status = 'ok' AND volume_m3 IS NULL, 'undefined', coalesce(status, 'no_equation'))
               AS status""",
            "volume_m3",
            f"IF(status IS NULL, NULL, {in_applicability_range()}) AS in_range",
        )

    def choose(
        self,
        trees: DataFrame,
        keep_cols: Sequence[str] | None = None,
        labels: Sequence[str] = (),
    ) -> DataFrame:
        """Add each tree's best application, its volume, ``in_range`` and ``n_candidates``.

        Each input row is one tree; candidates are ranked as in `best_candidate_sql`. The output
        includes the application's ``labels`` and the tree's ``keep_cols`` (all by default). The
        equations for a place and taxon are joined as one array and ranked within the row, which
        avoids regrouping by tree after the join.
        """
        fields = ", ".join([APPLICATION_ID, "formula", *BOUNDS, "n_copies", *labels])
        equations_by_site = (
            self.rows.filter("status = 'ok'")
            .groupBy(*SITE_KEY)
            .agg(F.expr(f"collect_list(struct({fields})) AS _offer"))
        )
        # Struct fields are in order of precedence, so array_min returns the best candidate.
        result_fields = [
            f"NOT {in_applicability_range(prefix='_e.')} AS outside",
            f"_e.{APPLICATION_ID} AS id",
            f"{self.evaluator.value_sql('double(diam)', 'double(alt)', '_e.formula.')} AS volume",
            *(f"_e.{name} AS {name}" for name in ("n_copies", *labels)),
        ]
        results_sql = f"transform(_offer, _e -> struct({', '.join(result_fields)}))"
        candidates = F.expr(f"filter({results_sql}, _c -> {all_positive('_c.volume')})")
        joined = join_on(trees, hint_shuffle_hash(equations_by_site), SITE_KEY, "left")
        return (
            with_columns_evaluated_once(joined, {"_candidates": candidates})
            .selectExpr(
                "*", "array_min(filter(_candidates, _c -> _c.id IS NOT NULL)) AS _best"
            )
            .select(
                *(keep_cols or trees.columns),
                *exprs(
                    f"_best.id AS {APPLICATION_ID}",
                    "_best.volume AS volume_m3",
                    "NOT array_min(_candidates).outside AS in_range",
                    """coalesce(aggregate(_candidates, 0L, (_n, _c) -> _n + _c.n_copies), 0L)
                       AS n_candidates""",
                    *(f"_best.{name} AS {name}" for name in labels),
                ),
            )
        )

    def unserved(self, trees: DataFrame) -> DataFrame:
        """Return the trees for which no equation of their place and taxon produces a volume."""
        return self.choose(trees).filter("n_candidates = 0").select(*trees.columns)


def evaluate_equations(
    trees: DataFrame, applications: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Evaluate the stored formulas for trees joined on any keys, such as ``clave_ecuacion``."""
    extra_cols = [key for key in on if key not in (APPLICATION_ID, *SITE_KEY)]
    return (
        CompiledEquations.of(applications, *extra_cols)
        .evaluate(trees, on)
        .drop("n_copies")
    )
