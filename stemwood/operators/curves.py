"""Compare formulas by their computed volumes, regardless of how they are written."""

import math
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stemwood.operators.evaluation import FormulaEvaluator
from stemwood.operators.formulas import distinct_formulas
from stemwood.operators.frames import exprs, join_on
from stemwood.operators.graphs import connected_components
from stemwood.workspace import checkpoint, materialize

# Diameter (cm) and height (m) of the probe trees used to compare formulas.
PROBE_TREES = tuple(product((10, 60), (5, 30)))
PROBE_VOLUMES = [f"v{i}" for i in range(len(PROBE_TREES))]

_FORMULAS_PER_BLOCK = 500
_OTHER_VOLUME_ALIASES = [f"{volume} AS other_{volume}" for volume in PROBE_VOLUMES]
_MAX_RATIO_SQL = (
    f"greatest({', '.join(f'{v} / other_{v}, other_{v} / {v}' for v in PROBE_VOLUMES)})"
)


def volume_curves(applications: DataFrame) -> DataFrame:
    """Return ``formula_id`` and `PROBE_VOLUMES` for formulas positive at every probe tree."""
    evaluator = FormulaEvaluator()
    stack_args = ", ".join(
        f"{i}, {diam}, {alt}" for i, (diam, alt) in enumerate(PROBE_TREES)
    )
    probes = evaluator.prepare(distinct_formulas(applications)).selectExpr(
        "formula_id",
        "formula",
        f"stack({len(PROBE_TREES)}, {stack_args}) AS (tree, diam, alt)",
    )
    volume_aggs = (
        f"max(IF(tree = {i}, volume_m3, NULL)) AS {v}"
        for i, v in enumerate(PROBE_VOLUMES)
    )
    return (
        evaluator.with_volume(probes)
        .groupBy("formula_id")
        .agg(*exprs(*volume_aggs))
        .filter(" AND ".join(f"{volume} > 0" for volume in PROBE_VOLUMES))
    )


def equivalent_formulas(
    applications: DataFrame, max_ratio: float = 1.0001
) -> DataFrame:
    """Return all formula pairs whose volumes differ by at most ``max_ratio`` at every probe tree.

    In log space, each formula is a point and equivalent formulas lie within a small distance on
    every axis. Each formula is indexed in one grid cell and compared only against cells within
    that distance. Skewed cells are salted into blocks to spread the comparisons across tasks.
    """
    return _find_similar_pairs(checkpoint(volume_curves(applications)), max_ratio)


def find_equivalence_classes(
    applications: DataFrame, max_ratio: float = 1.0001
) -> DataFrame:
    """Map each ``formula_id`` to the smallest id transitively linked by `equivalent_formulas`.

    The smallest id in each class gets no row. To avoid generating all pairs, the grid cell size
    matches the tolerance: all formulas in a cell are equivalent, so the first one represents the
    cell (its ``hub``). The distinct curves of two cells are compared, in blocks, only when their
    representatives are close but not equivalent.
    """
    cell_size = math.log(max_ratio) * (1 - 1e-6)
    cell_sql = f"struct({', '.join(f'floor(ln({v}) / {cell_size}D) AS {v}' for v in PROBE_VOLUMES)})"
    curves = materialize(
        volume_curves(applications).withColumn("cell", F.expr(cell_sql))
    )
    first_curve_sql = f"min(struct(formula_id, {', '.join(PROBE_VOLUMES)})) AS first"
    representatives = materialize(
        curves.groupBy("cell").agg(F.expr(first_curve_sql)).select("cell", "first.*")
    )
    members = join_on(
        curves, representatives.selectExpr("cell", "formula_id AS hub"), ["cell"]
    )
    candidate_pairs = materialize(_find_similar_pairs(representatives, max_ratio**3))

    points = materialize(members.select("hub", *PROBE_VOLUMES).distinct())
    other_points = points.selectExpr(
        "hub AS second_id", *_OTHER_VOLUME_ALIASES, "hash(*) AS draw"
    )
    block_counts = other_points.groupBy("second_id").agg(
        F.expr(f"ceil(count(*) / {_FORMULAS_PER_BLOCK}) n")
    )
    unresolved_pairs = candidate_pairs.filter(f"max_ratio > {max_ratio}D").join(
        block_counts, "second_id"
    )
    unresolved_pairs = unresolved_pairs.selectExpr(
        "first_id AS hub", "second_id", "explode(sequence(1, n)) block"
    )
    cross_cell_matches = join_on(
        join_on(points, unresolved_pairs, ["hub"]),
        join_on(other_points, block_counts, ["second_id"]).selectExpr(
            "*", "1 + pmod(draw, n) AS block"
        ),
        ["second_id", "block"],
        "left_semi",
        condition=f"{_MAX_RATIO_SQL} <= {max_ratio}D",
    )
    edges = (
        members.select("formula_id", "hub")
        .union(candidate_pairs.filter(f"max_ratio <= {max_ratio}D").drop("max_ratio"))
        .union(cross_cell_matches.select("hub", "second_id").distinct())
    )
    return connected_components(edges).toDF("formula_id", "class_id")


def _find_similar_pairs(curves: DataFrame, max_ratio: float) -> DataFrame:
    radius = math.log(max_ratio) + 1e-9
    cell_keys = [f"cell_{volume}" for volume in PROBE_VOLUMES]

    def cell_index_sql(volume: str, offset: float) -> str:
        return f"floor((ln({volume}) + {offset}D) / {4 * radius}D)"

    indexed_curves = curves.selectExpr(
        "formula_id AS second_id",
        *_OTHER_VOLUME_ALIASES,
        *(f"{cell_index_sql(volume, 0)} AS cell_{volume}" for volume in PROBE_VOLUMES),
    )
    query_curves = curves.withColumnRenamed("formula_id", "first_id")
    for volume in PROBE_VOLUMES:
        nearby_cells_sql = f"explode(sequence({cell_index_sql(volume, -radius)}, {cell_index_sql(volume, radius)}))"
        query_curves = query_curves.withColumn(
            f"cell_{volume}", F.expr(nearby_cells_sql)
        )

    block_counts = indexed_curves.groupBy(*cell_keys).agg(
        F.expr(f"ceil(count(*) / {_FORMULAS_PER_BLOCK}) AS n_blocks")
    )
    candidates = join_on(
        join_on(query_curves, block_counts, cell_keys).selectExpr(
            "*", "explode(sequence(1, n_blocks)) AS block"
        ),
        join_on(indexed_curves, block_counts, cell_keys).selectExpr(
            "*", "1 + pmod(hash(second_id), n_blocks) block"
        ),
        [*cell_keys, "block"],
    )
    return candidates.selectExpr(
        "first_id", "second_id", f"{_MAX_RATIO_SQL} AS max_ratio"
    ).filter(f"first_id < second_id AND max_ratio <= {max_ratio}D")
