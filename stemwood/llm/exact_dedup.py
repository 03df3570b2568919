"""Exact deduplication using an exchange of Golomb-coded fingerprints.

The exchange follows Sanders, Schlag and Müller, "Communication efficient algorithms for
fundamental big data problems" (2013):

1. Each partition sorts and deduplicates short fingerprints of its texts, then sends each range,
   Golomb-coded, to the partition that owns it.
2. Each owner replies to every message with a bitmap of the fingerprints it received more than once.
3. Only the texts of these candidates are grouped and compared byte for byte.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stemwood.llm.arrays import (
    coalesce_batches,
    group_offsets,
    counts_to_offsets,
    chunk_by_text_bytes,
)
from stemwood.llm.documents import map_batches, store, estimate_task_count
from stemwood.llm.golomb import decode_sorted, encode_sorted
from stemwood.llm.selection import (
    select_non_null_texts,
    filter_by_ids,
    exclude_documents_by_ids,
)
from stemwood.operators.frames import exprs, join_on

_ROWS_PER_SENDER = 1_000_000
_ROWS_PER_OWNER = 4_000_000
_PREAGGREGATE_BYTES = 32 << 20
_MESSAGE_SCHEMA = (
    "owner int, sender long, n int, code binary, sent array<long>, repeated array<long>"
)


def normalize_space(text: Column | str) -> Column:
    """Collapse each run of ASCII whitespace into a single space."""
    return F.regexp_replace(
        text, r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " "
    )


def find_exact_duplicates(docs: DataFrame, extra_bits: int = 10) -> DataFrame:
    """Group the documents whose texts are identical after `normalize_space`.

    Returns one row per document with ``keep_id`` (the smallest id in its group), ``group_size``,
    ``kept`` and ``text_sha256``. Null and empty texts form one group. Rows with a null id are
    dropped, rows with the same id count once, and other columns are ignored. Very long texts are
    compared in full.

    Fingerprints use ``extra_bits`` more bits than the document count needs, for a false positive
    rate of about one in ``2 ** extra_bits``. False positives never affect the result.
    """
    texts = select_non_null_texts(docs)
    digests = store(
        texts.select("doc_id", F.sha2(normalize_space("text"), 256).alias("sha"))
    )
    candidates = store(_exchange_fingerprints(digests, extra_bits))
    groups = _verify_duplicates(filter_by_ids(texts, candidates))
    return digests.join(groups, "doc_id", "left").selectExpr(
        "doc_id",
        "coalesce(keep_id, doc_id) AS keep_id",
        "coalesce(group_size, 1L) AS group_size",
        "coalesce(keep_id = doc_id, true) AS kept",
        "sha AS text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate documents using `find_exact_duplicates`, leaving all columns unchanged."""
    return exclude_documents_by_ids(
        docs, find_exact_duplicates(docs).filter("NOT kept")
    )


def _exchange_fingerprints(digests: DataFrame, extra_bits: int) -> DataFrame:
    """Return the ``doc_id`` of every document that shares its fingerprint with another."""
    n_docs = digests.count()
    n_owners = estimate_task_count(digests, n_docs, _ROWS_PER_OWNER)
    per_owner = (n_docs << extra_bits) // n_owners + 1
    fingerprint = (
        f"bigint(conv(left(sha, 15), 16, 10)) % {n_owners * per_owner} AS fingerprint"
    )
    encode = partial(_encode_fingerprint_messages, per_owner=per_owner)
    messages = store(
        map_batches(digests.selectExpr("doc_id", fingerprint), encode, _MESSAGE_SCHEMA)
    )
    replies = (
        messages.select("owner", "sender", "n", "code")
        .repartitionById(n_owners, "owner")
        .groupBy("owner")
        .applyInArrow(_flag_shared_fingerprints, "sender long, bitmap array<tinyint>")
    )
    with_replies = messages.select("sender", "sent", "repeated").join(replies, "sender")
    flagged_ids = (
        "filter(sent, (id, place) -> bit_get(bitmap[place >> 3], place & 7) = 1)"
    )
    return with_replies.selectExpr(
        f"explode(array_union({flagged_ids}, repeated)) AS doc_id"
    )


def _encode_fingerprint_messages(
    batches: Iterator[pa.RecordBatch], per_owner: int
) -> Iterator[pa.RecordBatch]:
    """Encode each batch of fingerprints as one message per owner.

    ``sent`` lists the ids in encoded order. It is only used to decode the reply and is not shuffled
    to the owner. ``repeated`` lists the documents that share a fingerprint within the batch. The
    first id in a message is the join key for its reply, so task placement and retries do not
    affect the result.
    """
    for batch in coalesce_batches(batches, _ROWS_PER_SENDER):
        batch = batch.sort_by("fingerprint")
        ids = batch["doc_id"].to_numpy()
        fingerprints = batch["fingerprint"].to_numpy()
        owners, values = np.divmod(fingerprints, per_owner)
        messages = []
        for start, end in pairwise(group_offsets(owners)):
            offsets = start + group_offsets(values[start:end])
            group_starts = offsets[:-1]
            counts = np.diff(offsets)
            messages.append(
                {
                    "owner": np.int32(owners[start]),
                    "sender": ids[start],
                    "n": np.int32(len(group_starts)),
                    "code": encode_sorted(values[group_starts]),
                    "sent": ids[group_starts],
                    "repeated": ids[start:end][np.repeat(counts > 1, counts)],
                }
            )
        yield pa.RecordBatch.from_pylist(messages)


def _flag_shared_fingerprints(messages: pa.Table) -> pa.Table:
    """For each message to an owner, build a bitmap of the fingerprints also in another message."""
    counts = messages["n"].to_numpy()
    payloads = zip(messages["code"].to_pylist(), counts.tolist())
    values = np.concatenate([decode_sorted(code, count) for code, count in payloads])
    _, inverse, occurrences = np.unique(values, return_inverse=True, return_counts=True)
    flags = np.split(occurrences[inverse] > 1, counts_to_offsets(counts)[1:-1])
    bitmaps = [np.packbits(mask, bitorder="little").view(np.int8) for mask in flags]
    return pa.table({"sender": messages["sender"], "bitmap": bitmaps})


def _verify_duplicates(candidates: DataFrame) -> DataFrame:
    """Return the ``keep_id`` and ``group_size`` of each candidate.

    Pre-aggregation means a text is shuffled only once per chunk that contains it.
    """
    normalized = candidates.select("doc_id", normalize_space("text").alias("text"))
    partial_groups = store(
        map_batches(
            normalized, _preaggregate_by_text, "text string, members array<long>"
        )
    )
    groups = partial_groups.groupBy("text").agg(
        *exprs("min(array_min(members)) AS keep_id", "sum(size(members)) AS group_size")
    )
    return join_on(partial_groups, groups, ["text"]).select(
        F.explode("members").alias("doc_id"), "keep_id", "group_size"
    )


def _preaggregate_by_text(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_by_text_bytes(batches, _PREAGGREGATE_BYTES):
        grouped = pa.table(chunk).group_by("text", use_threads=False)
        members = grouped.aggregate([("doc_id", "list")]).rename_columns(
            ["text", "members"]
        )
        yield from members.to_batches()
