"""Repair chat logs with missing, blank, duplicate or truncated turns, or incorrect roles.

Spark sorts the turns, flags their faults and encodes each conversation as a short symbol string. A
Viterbi search (`stemwood.llm.turn_edits`) finds the minimum-cost edits and Spark applies them, so
no message text passes through Python. Normal-sized conversations are shuffled once.

A conversation too large for one task is split into parts. Each part is summarized as one Viterbi
step, a search over those steps determines the state at each part boundary, and the parts are then
edited in parallel. The resulting edits do not depend on the split points.
"""

import hashlib
from collections.abc import Iterator
from functools import cache, partial
from itertools import batched, chain, groupby, pairwise, tee
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from stemwood.llm.documents import store, text_of
from stemwood.llm.selection import broadcast_if_small
from stemwood.llm.turn_edits import EMPTY, EditCosts, ConversationEditor
from stemwood.llm.viterbi import Transition
from stemwood.operators.frames import exprs, join_on
from stemwood.operators.ordering import OrderedGroups

FAULTS = ["blank", "duplicate", "truncated"]
COUNTS = ["gaps", *FAULTS, "illegal", "cost"]
# Count each row as at least this many bytes, so a part is bounded in row count as well as size.
MIN_ROW_BYTES = 4_096

_ROW_BYTES_SQL = f"greatest(octet_length(text), {MIN_ROW_BYTES})"
_SORT_COLUMNS = ["turn", "role", "text", "copy"]
_LAST_CHARACTER_SQL = r"right(trim(TRAILING ' \t\n\u000B\u000C\r' FROM text), 1)"
_FAULT_SQL = f"""CASE
    WHEN {_LAST_CHARACTER_SQL} = '' THEN 'blank'
    WHEN is_repeat THEN 'duplicate'
    WHEN {_LAST_CHARACTER_SQL} NOT IN ('.', '!', '?') THEN 'truncated'
END"""
_ROLE_INITIAL_SQL = "IF(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), 'o')"
_SYMBOL_SQL = f"decode(fault, NULL, {_ROLE_INITIAL_SQL}, 'truncated', upper({_ROLE_INITIAL_SQL}), 'x')"
_IS_LEGAL_TRANSITION_SQL = (
    "left(previous.role, 1) || left(role, 1) IN ('su', 'ua', 'au')"
)

_MOVE_TYPE = pa.struct({"label": pa.int32(), "target": pa.int32(), "cost": pa.int64()})
_STEP_TYPE = pa.list_(pa.list_(_MOVE_TYPE))
_MESSAGES_TYPE = pa.list_(pa.struct({"row": pa.int32(), "role": pa.string()}))
_EDITS_TYPE = pa.struct(
    {"audit": pa.string(), "cost": pa.int64(), "messages": _MESSAGES_TYPE}
)
_PARTS_PER_BATCH = 10_000


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), part_bytes: int = 4 << 20
) -> DataFrame:
    """Edit each conversation into an optional system message followed by user/assistant pairs.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Rows are
    sorted by turn (nulls first), then role and text. Each row gets the first fault that applies:
    *blank* (null or whitespace only), *duplicate* (same role and text as an earlier row) or
    *truncated* (not ending in ``.``, ``!`` or ``?``). Blank and duplicate rows are deleted. Roles
    are matched by first letter; rows with a null or unrecognized role are reassigned or deleted.
    Rows with a null ``conv_id`` form a single conversation.

    The output has each conversation's repaired ``messages`` (``turn``, ``role``, ``text``; inserted
    messages have a null turn and empty text), the edit ``cost`` and an ``audit`` string with one
    letter per edit: Delete, Insert, Keep or Rerole. Cost ties go to the first audit in ASCII order.
    ``gaps``, the three fault columns and ``illegal`` count missing turn numbers, faulty rows and
    invalid role transitions before repair.

    A conversation larger than ``part_bytes`` spans several rows, numbered by ``part`` and with
    ``is_whole`` false; their counts are additive. Individual texts are never split, and empty input
    produces empty output.
    """
    rows = turns.select(
        "conv_id",
        F.col("turn").cast("long"),
        F.make_valid_utf8("role").alias("role"),
        text_of().alias("text"),
    )
    sizes = rows.groupBy("conv_id").agg(F.expr(f"sum({_ROW_BYTES_SQL}) AS weight"))
    large_ids = store(sizes.where(f"weight > {part_bytes}").select("conv_id"))
    if large_ids.isEmpty():
        return _apply_edits(_prepare_whole_conversations(rows), costs)
    join_large_ids = partial(
        join_on, rows, broadcast_if_small(large_ids), ["conv_id"], nulls_match=True
    )
    parts = _with_boundary_states(
        store(_prepare_split_conversations(join_large_ids("left_semi"), part_bytes)),
        costs,
    )
    return _apply_edits(
        _prepare_whole_conversations(join_large_ids("left_anti")), costs
    ).union(_apply_edits(parts, costs))


def build_repair_report(repaired: DataFrame) -> DataFrame:
    """Return one row per conversation: counts, ``audit`` and a digest of its ``role:text`` lines.

    SHA-256 is sequential, so the parts of a conversation are streamed through one task in order.
    """
    lines_sql = r"array_join(transform(messages, m -> m.role || ':' || m.text), '\n')"
    unsplit_report = repaired.where("is_whole").selectExpr(
        "conv_id", *COUNTS, "audit", f"sha2({lines_sql}, 256) AS repaired_sha256"
    )
    parts = repaired.where("NOT is_whole").selectExpr(
        "conv_id", *COUNTS, "audit", f"{lines_sql} AS lines", "part"
    )
    return unsplit_report.union(
        _repartition_and_sort(parts).mapInArrow(
            _summarize_conversations, unsplit_report.schema
        )
    )


def _prepare_whole_conversations(rows: DataFrame) -> DataFrame:
    occurrence_sql = (
        "row_number() OVER (PARTITION BY conv_id, role, text ORDER BY turn) AS copy"
    )
    previous_sql = f"lag(struct(turn, role)) OVER (PARTITION BY conv_id ORDER BY {', '.join(_SORT_COLUMNS)})"
    ordered = rows.repartition("conv_id").selectExpr("*", occurrence_sql)
    ordered = ordered.selectExpr(
        "*", "copy > 1 AS is_repeat", f"{previous_sql} AS previous", "0L part"
    )
    state_exprs = f"{EMPTY} AS first_state", "int(NULL) AS last_state"
    return _aggregate_parts(ordered).selectExpr("*", "true AS is_whole", *state_exprs)


def _prepare_split_conversations(rows: DataFrame, part_bytes: int) -> DataFrame:
    """Split large conversations into parts and aggregate each part.

    Like `_prepare_whole_conversations`, but uses a distributed sort and a join instead of windows.
    """
    dedup_keys = ["conv_id", "role", "digest"]
    numbered = rows.withColumn("copy", F.monotonically_increasing_id())
    rows = store(numbered.withColumn("digest", F.sha2("text", 256)))
    first_occurrences = rows.groupBy(*dedup_keys).agg(
        F.expr("min(struct(turn, copy)).copy AS first_copy")
    )
    flagged = join_on(rows, first_occurrences, dedup_keys, nulls_match=True)
    flagged = flagged.selectExpr(
        "conv_id", *_SORT_COLUMNS, "copy <> first_copy AS is_repeat"
    )
    running_aggs = {
        "previous": ("max", "struct(turn, role)"),
        "weight": ("sum", _ROW_BYTES_SQL),
    }
    ordered = (
        OrderedGroups.of(flagged, ["conv_id"], _SORT_COLUMNS).running(running_aggs).rows
    )
    return _aggregate_parts(ordered.selectExpr("*", f"weight DIV {part_bytes} AS part"))


def _aggregate_parts(ordered: DataFrame) -> DataFrame:
    """Aggregate each part into its counts, its sorted ``rows`` and their ``symbols``."""
    return (
        ordered.selectExpr("*", f"{_FAULT_SQL} AS fault")
        .groupBy("conv_id", "part")
        .agg(
            *exprs(
                "sum(greatest(turn - previous.turn - 1, 0)) AS gaps",
                *(f"count_if(fault = '{fault}') AS {fault}" for fault in FAULTS),
                f"count(previous) - count_if({_IS_LEGAL_TRANSITION_SQL}) AS illegal",
                f"sort_array(collect_list(struct({', '.join(_SORT_COLUMNS)}, {_SYMBOL_SQL} AS symbol))) rows",
            )
        )
        .selectExpr("*", "array_join(rows.symbol, '') AS symbols")
    )


def _with_boundary_states(parts: DataFrame, costs: EditCosts) -> DataFrame:
    def summarize_parts(symbols: pa.Array) -> pa.Array:
        return pa.array(
            map(ConversationEditor(costs).as_one_step, symbols.to_pylist()), _STEP_TYPE
        )

    step = F.arrow_udf(summarize_parts, from_arrow_type(_STEP_TYPE))("symbols").alias(
        "step"
    )
    output_template = parts.selectExpr(
        "conv_id", "part", "int(NULL) first_state", "int(NULL) last_state"
    )
    steps = _repartition_and_sort(parts.select("conv_id", "part", step))
    states = steps.mapInArrow(
        partial(_compute_boundary_states, costs=costs), output_template.schema
    )
    parts = join_on(parts, states, ["conv_id", "part"], nulls_match=True)
    return parts.selectExpr("*", "false AS is_whole")


def _apply_edits(parts: DataFrame, costs: EditCosts) -> DataFrame:
    def compute_edits(
        symbols: pa.Array, first_states: pa.Array, last_states: pa.Array
    ) -> pa.Array:
        columns = (
            column.to_pylist() for column in (symbols, first_states, last_states)
        )
        return pa.array(
            map(cache(ConversationEditor(costs).edit), *columns), _EDITS_TYPE
        )

    edits = F.arrow_udf(compute_edits, from_arrow_type(_EDITS_TYPE))(
        "symbols", "first_state", "last_state"
    )
    message_sql = """struct(
        get(rows, m.row).turn AS turn,
        coalesce(m.role, get(rows, m.row).role) AS role,
        coalesce(get(rows, m.row).text, '') AS text)"""
    return parts.withColumn("edits", edits).selectExpr(
        *("conv_id", "part", "is_whole", *COUNTS[:-1], "edits.cost", "edits.audit"),
        f"transform(edits.messages, m -> {message_sql}) AS messages",
    )


def _repartition_and_sort(parts: DataFrame) -> DataFrame:
    return parts.repartition("conv_id").sortWithinPartitions("conv_id", "part")


def _group_by_conversation(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Scalar, Iterator]]:
    """Yield each conversation id with a lazy iterator over its parts."""
    parts = (part for batch in batches for part in batch.to_struct_array())
    for conv_id, group in groupby(parts, itemgetter("conv_id")):
        yield conv_id, (part.as_py() for part in group)


def _compute_boundary_states(
    batches: Iterator[pa.RecordBatch], costs: EditCosts
) -> Iterator[pa.RecordBatch]:
    editor = ConversationEditor(costs)
    for conv_id, parts in _group_by_conversation(batches):
        search_parts, pending_parts = tee(parts)
        steps = (
            [[Transition(**move) for move in moves] for moves in part["step"]]
            for part in search_parts
        )
        boundary_states = pairwise(chain([EMPTY], editor.states_after(steps)))
        part_states = (
            (part["part"], *states)
            for part, states in zip(pending_parts, boundary_states, strict=True)
        )
        for chunk in batched(part_states, _PARTS_PER_BATCH):
            part_numbers, *states = zip(*chunk, strict=True)
            columns = [
                pa.array(part_numbers),
                *(pa.array(column, pa.int32()) for column in states),
            ]
            names = ["conv_id", "part", "first_state", "last_state"]
            yield pa.record_batch([pa.repeat(conv_id, len(chunk)), *columns], names)


def _summarize_conversations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for conv_id, parts in _group_by_conversation(batches):
        totals, audits, digest, separator = (
            dict.fromkeys(COUNTS, 0),
            [],
            hashlib.sha256(),
            "",
        )
        for part in parts:
            totals = {name: total + part[name] for name, total in totals.items()}
            audits.append(part["audit"])
            if part["lines"]:
                digest.update(f"{separator}{part['lines']}".encode())
                separator = "\n"
        values = {
            **totals,
            "audit": "".join(audits),
            "repaired_sha256": digest.hexdigest(),
        }
        columns = {name: [value] for name, value in values.items()}
        yield pa.record_batch({"conv_id": pa.repeat(conv_id, 1), **columns})
