"""Filter documents by a list of ids while shuffling as little text as possible.

A small list is broadcast. A larger one is hashed into a bitmap of bounded size, with each id
setting one bit. The bitmap is broadcast as a prefilter: a document whose bit is unset is known not
to match during the scan. An exact join resolves the rest, so both paths give the same result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stemwood.llm.documents import store, text_of

# Broadcast limit for ids or other narrow rows: about 64 MB as a hash table.
MAX_BROADCAST_ROWS = 2_000_000
# Prefilter bitmap size (64 MB). It is prime, so evenly spaced ids use every bit before colliding.
SIEVE_BITS = 2**29 - 3
# Number of bits in one Spark bitmap bucket.
_BITMAP_BUCKET_BITS = 32_768


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialised DataFrame if it is small, to avoid a shuffle."""
    return F.broadcast(df) if _is_broadcastable(df) else df


def filter_by_ids(docs: DataFrame, materialised_ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is in ``materialised_ids``, preserving column order."""
    ids = materialised_ids.select("doc_id")
    if _is_broadcastable(ids):
        return _join_on_doc_id(docs, F.broadcast(ids), "left_semi")
    return _join_on_doc_id(
        _join_on_bitmap(docs, _build_id_bitmap(ids), "left_semi"), ids, "left_semi"
    )


def exclude_documents_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Apply `deduplicate_by_doc_id` and drop the documents in ``ids``, preserving column order."""
    return exclude_rows_by_ids(deduplicate_by_doc_id(docs), store(ids.select("doc_id")))


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return the row with the lexicographically greatest text for each non-null ``doc_id``.

    The ids are shuffled to find duplicates; text is shuffled only for the duplicated ids.
    """
    valid_docs = docs.filter("doc_id IS NOT NULL")
    duplicate_ids = (
        valid_docs.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return valid_docs
    duplicate_ids = store(duplicate_ids)
    max_text_row = F.max_by(F.struct("*"), text_of()).alias("row")
    deduplicated = (
        filter_by_ids(valid_docs, duplicate_ids)
        .groupBy("doc_id")
        .agg(max_text_row)
        .select("row.*")
    )
    return exclude_rows_by_ids(valid_docs, duplicate_ids).union(deduplicated)


def select_non_null_texts(docs: DataFrame) -> DataFrame:
    """Return non-null ``doc_id`` and ``text`` columns, deduplicated by `deduplicate_by_doc_id`."""
    return deduplicate_by_doc_id(
        docs.select(F.col("doc_id").cast("long"), text_of().alias("text"))
    )


def exclude_rows_by_ids(docs: DataFrame, materialised_ids: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is not in ``materialised_ids``, preserving column order."""
    if _is_broadcastable(materialised_ids):
        return _join_on_doc_id(docs, F.broadcast(materialised_ids), "left_anti")
    bitmap = store(_build_id_bitmap(materialised_ids))
    candidate_ids = _join_on_bitmap(docs.select("doc_id"), bitmap, "left_semi")
    false_positive_ids = store(
        _join_on_doc_id(candidate_ids, materialised_ids, "left_anti")
    )
    return _join_on_bitmap(docs, bitmap, "left_anti").union(
        filter_by_ids(docs, false_positive_ids)
    )


def _is_broadcastable(df: DataFrame) -> bool:
    return df.count() <= MAX_BROADCAST_ROWS


def _join_on_doc_id(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    return docs.join(ids, docs["doc_id"] == ids["doc_id"], how)


def _bitmap_bucket_and_bit(doc_id: Column) -> tuple[Column, Column]:
    position = F.pmod(doc_id.cast("long"), F.lit(SIEVE_BITS))
    return F.floor(position / _BITMAP_BUCKET_BITS), position % _BITMAP_BUCKET_BITS


def _build_id_bitmap(ids: DataFrame) -> DataFrame:
    bucket, bit = _bitmap_bucket_and_bit(F.col("doc_id"))
    return ids.groupBy(bucket.alias("page")).agg(
        F.bitmap_construct_agg(bit).alias("bits")
    )


def _join_on_bitmap(docs: DataFrame, bitmap: DataFrame, how: str) -> DataFrame:
    bucket, bit = _bitmap_bucket_and_bit(docs["doc_id"])
    byte = F.substring(bitmap["bits"], F.shiftright(bit, 3).cast("int") + 1, 1)
    is_set = (
        F.bit_get(F.conv(F.hex(byte), 16, 10).cast("int"), (bit % 8).cast("int")) == 1
    )
    return docs.join(F.broadcast(bitmap), (bucket == bitmap["page"]) & is_set, how)
