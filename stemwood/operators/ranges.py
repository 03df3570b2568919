"""Find overlaps and gaps between diameter ranges for each place and taxon.

Both use a sweep line over diameters with `OrderedGroups`, so a skewed place and taxon is
distributed across tasks, and ranges that cannot overlap are never joined.
"""

from pyspark.sql import DataFrame

from stemwood.functions.conditions import all_finite
from stemwood.operators.evaluation import with_formula_status
from stemwood.operators.frames import exprs, join_on, filter_not_null
from stemwood.operators.ordering import OrderedGroups
from stemwood.schemas import APPLICATION_ID, PLACE_AND_TAXON
from stemwood.workspace import checkpoint

_FINITE_RANGE = all_finite("dbh_min_cm", "dbh_max_cm")


def _rank_ranges(applications: DataFrame) -> DataFrame:
    """Compute each range's ``rank`` by lower bound and the ``last_rank`` starting before it ends.

    Consecutive ranks with the same formula form a ``run``; ``last_run`` is the run that contains
    ``last_rank``.
    """
    ranges = (
        filter_not_null(applications, *PLACE_AND_TAXON, "ecuacion_normalizada")
        .filter(f"{_FINITE_RANGE} AND dbh_min_cm < dbh_max_cm")
        .selectExpr(
            *PLACE_AND_TAXON,
            f"{APPLICATION_ID} AS id",
            "unhex(sha2(ecuacion_normalizada, 256)) AS formula",
            "dbh_min_cm AS low",
            "dbh_max_cm AS high",
        )
    )
    # End events sort before start events at the same diameter, so adjacent ranges do not overlap.
    events = ranges.selectExpr("*", "stack(2, low, 1, high, 0) AS (at, starts)")
    run_start_flag = "int(starts = 1 AND NOT formula <=> previous.formula)"
    cumulative = (
        OrderedGroups.of(events, PLACE_AND_TAXON, ["at", "starts", "id"])
        .running(
            before={
                "n_started": ("sum", "starts"),
                "previous": ("max", "IF(starts = 1, struct(at, id, formula), NULL)"),
            }
        )
        .running(before={"n_runs": ("sum", run_start_flag)})
    )
    return cumulative.rows.groupBy(*ranges.columns).agg(
        *exprs(
            "min(n_started + starts) AS rank",
            "max(n_started) AS last_rank",
            f"min(n_runs + {run_start_flag}) AS run",
            "max(n_runs) AS last_run",
        )
    )


def range_overlaps(applications: DataFrame, ranks_per_block: int = 256) -> DataFrame:
    """Find pairs of different formulas with overlapping diameter ranges per place and taxon.

    A range overlaps exactly the ranks after its own up to its last rank. Runs with the same formula
    are skipped entirely, so the cost is linear in the number of pairs found. Long runs are split
    into blocks to distribute the join across tasks.
    """
    ranked = checkpoint(_rank_ranges(applications))
    runs = (
        ranked.withColumnRenamed("formula", "run_formula")
        .groupBy(*PLACE_AND_TAXON, "run", "run_formula")
        .agg(*exprs("min(rank) AS run_start", "max(rank) AS run_end"))
    )
    overlapping_runs = ranked.filter("last_run > run").selectExpr(
        "* EXCEPT (rank, run)", "explode(sequence(run + 1, last_run)) AS run"
    )
    first_block = f"run_start DIV {ranks_per_block}"
    last_block = f"least(run_end, last_rank) DIV {ranks_per_block}"
    overlapping_blocks = (
        join_on(overlapping_runs, runs, [*PLACE_AND_TAXON, "run"])
        .filter("formula <> run_formula")
        .selectExpr("*", f"explode(sequence({first_block}, {last_block})) AS block")
    )
    candidates = ranked.selectExpr(
        *PLACE_AND_TAXON,
        "run",
        f"rank DIV {ranks_per_block} AS block",
        "struct(id, rank, low, high) AS partner",
    )
    join_keys = [*PLACE_AND_TAXON, "run", "block"]
    return join_on(
        overlapping_blocks, candidates, join_keys, condition="partner.rank <= last_rank"
    ).selectExpr(
        "least(id, partner.id) AS first_id",
        "greatest(id, partner.id) AS second_id",
        "partner.low AS overlap_min_cm",
        "least(high, partner.high) AS overlap_max_cm",
    )


def diameter_coverage(applications: DataFrame) -> DataFrame:
    """Return the merged diameter intervals of computable equations, with the gap after each."""
    valid_ranges = filter_not_null(applications, *PLACE_AND_TAXON).filter(
        f"{_FINITE_RANGE} AND dbh_min_cm <= dbh_max_cm"
    )
    by_lower_bound = (
        with_formula_status(valid_ranges)
        .filter("status = 'ok'")
        .groupBy(*PLACE_AND_TAXON, "dbh_min_cm")
        .agg(*exprs("max(dbh_max_cm) AS dbh_max_cm", "count(*) AS n"))
    )
    interval_start_flag = "int(reach IS NULL OR reach < dbh_min_cm)"
    cumulative = (
        OrderedGroups.of(by_lower_bound, PLACE_AND_TAXON, ["dbh_min_cm"])
        .running(
            before={"reach": ("max", "dbh_max_cm")},
            after={"next_cm": ("min", "dbh_min_cm")},
        )
        .running(before={"n_stretches": ("sum", interval_start_flag)})
    )
    return (
        cumulative.rows.selectExpr(
            "*", f"int(n_stretches + {interval_start_flag}) AS stretch_no"
        )
        .groupBy(*PLACE_AND_TAXON, "stretch_no")
        .agg(
            *exprs(
                "min(dbh_min_cm) AS from_cm",
                "max(dbh_max_cm) AS to_cm",
                "sum(n) AS n_applications",
                "max_by(next_cm, dbh_min_cm) - max(dbh_max_cm) AS gap_after_cm",
            )
        )
    )
