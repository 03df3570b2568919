"""Replace PII with surrogates that are consistent across the corpus.

The first scan collects the distinct entities. Each gets a surrogate derived from a secret key,
retrying on collisions with a real value or another entity's surrogate. The second scan rewrites
the texts. It can recompute default (first-attempt) surrogates, so only overrides are joined in.
"""

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from stemwood.llm.arrays import chunk_by_text_bytes
from stemwood.llm.documents import store, text_of
from stemwood.llm.person_names import infer_gender
from stemwood.llm.pii_detection import Mention, find_mentions
from stemwood.llm.surrogates import (
    ATTEMPTS_PER_WIDTH,
    capacity_of,
    generate_surrogate,
    match_original_style,
)
from stemwood.operators.frames import join_on, union_all

_ENTITY_KEY = ["kind", "value"]
_ENTITY_FIELDS = {"kind": pa.string(), "value": pa.string()}
_MENTION_TYPE = pa.struct(
    {"text_hash": pa.int64(), **_ENTITY_FIELDS, "gender": pa.int32()}
)
_PROPOSAL_TYPE = pa.struct(
    {
        **_ENTITY_FIELDS,
        "attempt": pa.int64(),
        "surrogate": pa.string(),
        "usual": pa.bool_(),
    }
)
_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)
_REWRITE_SCHEMA = (
    "text string, entities array<struct<kind string, start long, end long>>"
)
_MAX_BROADCAST_BYTES = 32 << 20
_PROPOSALS_PER_BATCH = 10_000
# Attempts per pending entity double on each pass, up to this total across all pending entities.
_PROPOSALS_PER_PASS = 1_000_000


def replace_pii(docs: DataFrame, key: bytes | None = None) -> DataFrame:
    """Replace PII in ``text`` and add surrogate spans as ``entities`` (``kind``, ``start``, ``end``).

    Covers names, credentials, street, e-mail, IP and MAC addresses, and phone, card, account and
    social security numbers. All mentions of an entity share one surrogate regardless of
    punctuation. Distinct entities get distinct surrogates, and no surrogate equals a real value in
    the corpus. Given names are exempt from the last rule: they map to other common names of the
    same script and gender, inferred from titles or else from the name's suffix. If the corpus uses
    more than half of a number format's values, these rules cannot be met and an error is raised.

    Keep ``key`` secret. It defaults to a digest of all entities, so reruns are deterministic but
    a different corpus gets different surrogates.

    Texts without PII, including nulls, are unchanged and have no entities. Very long texts are
    scanned in full. All rows are preserved, and an existing ``entities`` column is overwritten.
    """
    hashed = docs.select(text_of().alias("text")).withColumn(
        "text_hash", F.xxhash64("text")
    )
    mentions = store(
        hashed.mapInArrow(_extract_mentions, from_arrow_type(_MENTION_TYPE))
    )
    entities = store(
        mentions.groupBy(*_ENTITY_KEY).agg(F.expr("int(sign(sum(gender))) AS gender"))
    )
    key = _compute_entities_digest(entities) if key is None else key

    overrides = store(
        join_on(
            mentions, assign_surrogates(entities, key).where("NOT usual"), _ENTITY_KEY
        )
    )
    overrides_by_text = overrides.groupBy("text_hash").agg(
        F.collect_set(F.struct(*_ENTITY_KEY, "surrogate")).alias("redraws")
    )
    (estimated_bytes,) = overrides.selectExpr(
        "coalesce(sum(2 * octet_length(value) + 64), 0)"
    ).first()
    if estimated_bytes <= _MAX_BROADCAST_BYTES:
        overrides_by_text = F.broadcast(overrides_by_text)

    def rewrite_batch(texts: pa.Array, batch_overrides: pa.Array) -> pa.Array:
        return _rewrite_texts(texts, batch_overrides, key)

    keyed_docs = docs.select(
        F.struct("*").alias("row"), F.xxhash64(text_of()).alias("text_hash")
    )
    rewrite_udf = F.arrow_udf(rewrite_batch, _REWRITE_SCHEMA).asNondeterministic()
    result = F.col("result")
    return (
        keyed_docs.join(overrides_by_text, "text_hash", "left")
        .withColumn("result", rewrite_udf(F.make_valid_utf8("row.text"), "redraws"))
        .withColumn("row", F.col("row").withField("text", result["text"]))
        .withColumn("row", F.col("row").withField("entities", result["entities"]))
        .select("row.*")
    )


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Assign a unique ``surrogate`` to each entity, with ``usual`` marking default surrogates.

    ``entities`` is a materialised DataFrame of ``kind``, ``value`` and ``gender``. Each entity
    takes its first unused candidate. Collisions within a pass are resolved in favour of the
    smallest ``value``.
    """
    pending = entities
    n_pending = entities.count()
    assignments = []
    attempts = range(1)
    reserved = entities.where("kind <> 'given_name'").selectExpr(
        "kind", "value AS surrogate"
    )
    while True:
        propose = partial(_propose_surrogates, key=key, attempts=attempts)
        newly_assigned = store(
            pending.mapInArrow(propose, from_arrow_type(_PROPOSAL_TYPE))
            .where("surrogate <> value")
            .join(reserved, ["kind", "surrogate"], "left_anti")
            .groupBy(*_ENTITY_KEY)
            .agg(F.expr("min(struct(attempt, surrogate, usual)) AS claim"))
            .groupBy("kind", "claim.surrogate")
            .agg(F.expr("min(struct(value, claim.usual)) AS winner"))
            .select("kind", "surrogate", "winner.*")
        )
        assignments.append(newly_assigned)
        n_pending -= newly_assigned.count()
        if not n_pending:
            return union_all(assignments)
        if ATTEMPTS_PER_WIDTH - 1 in attempts:
            _check_surrogate_capacity(entities)
        pending = store(pending.join(newly_assigned, _ENTITY_KEY, "left_anti"))
        reserved = reserved.union(newly_assigned.select("kind", "surrogate"))
        n_attempts = min(2 * len(attempts), max(1, _PROPOSALS_PER_PASS // n_pending))
        attempts = range(attempts.stop, attempts.stop + n_attempts)


def _check_surrogate_capacity(entities: DataFrame) -> None:
    def compute_capacities(kinds: pa.Array, values: pa.Array) -> pa.Array:
        return pa.array(
            map(capacity_of, kinds.to_pylist(), values.to_pylist()), pa.float64()
        )

    capacity = F.arrow_udf(compute_capacities, "double")(*_ENTITY_KEY).alias("capacity")
    format_counts = (
        entities.select("kind", capacity).groupBy("kind", "capacity").count()
    )
    if exhausted := format_counts.where("2 * count > capacity").first():
        raise ValueError(
            f"{exhausted['count']} of the {exhausted.capacity:.0f} values of a {exhausted.kind} format occur, "
            "which leaves too few to give each a surrogate of its own"
        )


def _compute_entities_digest(entities: DataFrame) -> bytes:
    hash_exprs = [
        f"bit_xor(xxhash64({seed}, sha2(concat(kind, value), 256)))"
        for seed in range(4)
    ]
    return hashlib.sha256(
        repr(tuple(entities.selectExpr(*hash_exprs).first())).encode()
    ).digest()


def _extract_mentions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_by_text_bytes(batches):
        rows = {
            (
                chunk["text_hash"][index].as_py(),
                mention.kind,
                mention.value,
                mention.gender,
            )
            for index, _, mentions in find_mentions(chunk["text"])
            for mention in mentions
        }
        yield pa.RecordBatch.from_struct_array(pa.array(list(rows), _MENTION_TYPE))


def _propose_surrogates(
    batches: Iterator[pa.RecordBatch], key: bytes, attempts: range
) -> Iterator[pa.RecordBatch]:
    def iter_proposals(kind: str, value: str, gender: int) -> Iterator[tuple]:
        has_default_gender = not gender or gender == infer_gender(value)
        for attempt in attempts:
            surrogate = generate_surrogate(key, kind, value, attempt, gender)
            yield kind, value, attempt, surrogate, has_default_gender and not attempt

    rows = (
        row
        for batch in batches
        for entity in batch.to_pylist()
        for row in iter_proposals(**entity)
    )
    for chunk in batched(rows, _PROPOSALS_PER_BATCH):
        yield pa.RecordBatch.from_struct_array(pa.array(chunk, _PROPOSAL_TYPE))


def _rewrite_texts(texts: pa.Array, overrides: pa.Array, key: bytes) -> pa.Array:
    changed_mask = np.zeros(len(texts), bool)
    new_texts = []
    spans = [[]] * len(texts)
    for index, text, mentions in find_mentions(texts):
        text_overrides = {
            (r["kind"], r["value"]): r["surrogate"]
            for r in overrides[index].as_py() or ()
        }
        surrogates = {
            entity: text_overrides.get(entity) or generate_surrogate(key, *entity)
            for entity in {(mention.kind, mention.value) for mention in mentions}
        }
        new_text, spans[index] = _replace_mentions(text, mentions, surrogates)
        new_texts.append(new_text)
        changed_mask[index] = True
    texts = pc.replace_with_mask(texts, changed_mask, pa.array(new_texts, texts.type))
    return pa.StructArray.from_arrays(
        [texts, pa.array(spans, _SPANS_TYPE)], ["text", "entities"]
    )


def _replace_mentions(
    text: str, mentions: list[Mention], surrogates: dict[tuple[str, str], str]
) -> tuple[str, list[tuple[str, int, int]]]:
    """Replace mentions with surrogates, returning the new text and the surrogate spans in it."""
    parts, spans, cursor, offset_shift = [], [], 0, 0
    for start, end, kind, value, _ in mentions:
        replacement = match_original_style(
            text[start:end], kind, surrogates[kind, value]
        )
        parts += [text[cursor:start], replacement]
        spans.append(
            (kind, start + offset_shift, start + offset_shift + len(replacement))
        )
        cursor = end
        offset_shift = offset_shift + len(replacement) - (end - start)
    return "".join([*parts, text[cursor:]]), spans
