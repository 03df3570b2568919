"""Row numbering and running aggregates that avoid moving a whole table or group into one task."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stemwood.operators.frames import exprs, join_on
from stemwood.schemas import APPLICATION_ID
from stemwood.workspace import checkpoint, materialize

# monotonically_increasing_id stores the row index in the lower 33 bits and the partition ID above.
_ROWS_PER_PARTITION = 1 << 33

# SQL templates for merging two partial results of each aggregate function.
_MERGE_TEMPLATES = {
    "sum": "coalesce({}, 0) + coalesce({}, 0)",
    "min": "least({}, {})",
    "max": "greatest({}, {})",
}
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

Aggregates = Mapping[str, tuple[str, str]]


def assign_ids(
    df: DataFrame, order_by: Sequence[str], name: str = APPLICATION_ID
) -> DataFrame:
    """Prepend a column of consecutive IDs starting at 1, in ascending order with nulls last.

    Rows are numbered per partition after a distributed sort, and only the partition sizes are
    collected. The sorted rows are materialized first so that task retries cannot change the IDs.
    """
    sorted_df = df.orderBy(*map(F.asc_nulls_last, order_by))
    indexed_df = materialize(
        sorted_df.withColumn("_place", F.monotonically_increasing_id())
    )
    partition_id = f"int(_place DIV {_ROWS_PER_PARTITION})"
    partition_sizes = dict(indexed_df.groupBy(F.expr(partition_id)).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=1,
    )
    offsets_sql = ", ".join(f"{offset}L" for offset in offsets)
    id_sql = f"array({offsets_sql})[{partition_id}] + _place % {_ROWS_PER_PARTITION}"
    return indexed_df.selectExpr(f"{id_sql} AS {name}", "* EXCEPT (_place)")


@dataclass(frozen=True)
class OrderedGroups:
    """Groups of ordered rows, evenly range-partitioned so that a skewed group spans many tasks.

    A running aggregate merges a window within each partition with partial aggregates from the
    group's other partitions.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Self:
        """Range-partition ``df``. Rows must be unique on the ``order`` columns within a group."""
        partitioned_df = df.repartitionByRange(*keys, *order).withColumn(
            "_slice", F.spark_partition_id()
        )
        return cls(checkpoint(partitioned_df), keys, order)

    def checkpointed(self) -> Self:
        """Return a checkpointed copy so that later aggregates do not recompute earlier ones."""
        return replace(self, rows=checkpoint(self.rows))

    def running(
        self, before: Aggregates | None = None, after: Aggregates | None = None
    ) -> Self:
        """Add aggregates over the group's rows strictly before, or strictly after, each row.

        Both arguments map an output column to a function (``sum``, ``min`` or ``max``) and a SQL
        expression. For an empty window frame, ``sum`` returns 0 and the others return null.
        """
        agg_specs = [
            (name, function, expression, direction)
            for aggregates, direction in ((before or {}, "ASC"), (after or {}, "DESC"))
            for name, (function, expression) in aggregates.items()
        ]
        keys = ", ".join(self.keys)
        partial_aggs = []
        carry_aggs = []
        local_aggs = []
        merged_aggs = {}
        for name, function, expression, direction in agg_specs:
            order = ", ".join(f"{column} {direction}" for column in self.order)
            cross_partition_window = (
                f"PARTITION BY {keys} ORDER BY _slice {direction} {_PRECEDING_FRAME}"
            )
            local_window = (
                f"PARTITION BY {keys}, _slice ORDER BY {order} {_PRECEDING_FRAME}"
            )
            partial_aggs.append(f"{function}({expression}) AS {name}")
            carry_aggs.append(
                f"{function}({name}) OVER ({cross_partition_window}) AS _carried_{name}"
            )
            local_aggs.append(
                f"{function}({expression}) OVER ({local_window}) AS {name}"
            )
            merged_aggs[name] = F.expr(
                _MERGE_TEMPLATES[function].format(name, f"_carried_{name}")
            )

        # At most two rows per partition: only its first and last groups can span partitions.
        boundary_groups = (
            self.rows.groupBy(*self.keys, "_slice")
            .agg(*exprs(*partial_aggs))
            .selectExpr(
                *self.keys,
                "_slice",
                *carry_aggs,
                f"count(*) OVER (PARTITION BY {keys}) _n",
            )
            .filter("_n > 1")
        )
        joined_df = join_on(
            self.rows.selectExpr("*", *local_aggs),
            F.broadcast(boundary_groups),
            [*self.keys, "_slice"],
            "left",
            nulls_match=True,
        )
        return replace(
            self,
            rows=joined_df.withColumns(merged_aggs).select(
                *self.rows.columns, *merged_aggs
            ),
        )
