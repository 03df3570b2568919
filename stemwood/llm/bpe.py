"""Byte-level BPE encoding and decoding, run as DuckDB queries inside each Spark partition.

Each task splits its texts into words and encodes each distinct word once. A word's bytes become
token-position rows. A recursive query joins them to the merge table and merges each word's leftmost
lowest-rank pair until no mergeable pairs remain. Decoding joins token-position rows to the
vocabulary and concatenates each text's pieces in order. Neither requires a shuffle.

The query takes one iteration per merge, so words are split into *segments* of bounded length.
A token sequence is a word's encoding if and only if every adjacent pair is the encoding of its own
bytes. The token pair at each segment boundary is therefore re-encoded until all are stable.
"""

import base64
from collections import deque
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import batched, pairwise
from pathlib import Path
from typing import Self

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stemwood.llm.arrays import (
    to_binary_array,
    bounded_slices,
    flatten_bytes,
    to_list_array,
    counts_to_offsets,
    concat_ranges,
)
from stemwood.llm.documents import (
    limit_arrow_batch_size,
    map_texts,
    release_memory,
    with_struct_fields,
)

# The split pattern that the public 50k byte-level vocabularies were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_SEGMENT_BYTES = 32
# The query stores positions in 16 bits, and a boundary pair spans two pieces.
_MAX_PIECE_BYTES = 1 << 15
# Encoding a chunk takes dozens of times its size in memory, all outside the executor's heap.
_TEXT_BYTES_PER_STEP = 1 << 20
_ROWS_PER_QUERY = 100_000
_CACHE_BYTES = 32 << 20
_TOKEN_LIST = pa.list_(pa.int32())

BoundaryPair = tuple[int, int]

# Each row also stores its right neighbour, so merging needs no sort. ``pair`` packs a pair's rank
# and both positions into one integer, whose minimum identifies the next pair to merge.
CONTRACT_PAIRS_SQL = """
WITH RECURSIVE state(word, pos, token, next_pos, next_token, done) AS (
    SELECT word, pos, token, pos + 1, next_token, false FROM word_bytes
    UNION ALL
    SELECT
        word,
        CASE WHEN pos = right_pos THEN left_pos ELSE pos END,
        CASE WHEN pos = right_pos THEN merged ELSE token END,
        next_pos,
        CASE WHEN next_pos = left_pos THEN merged ELSE next_token END,
        merged IS NULL
    FROM state LEFT JOIN (
        SELECT word, (pair >> 32)::INT AS merged, ((pair >> 16) & 65535)::INT AS left_pos,
            (pair & 65535)::INT AS right_pos
        FROM (
            SELECT word, min((rank * 4294967296) | (pos::BIGINT * 65536) | next_pos) AS pair
            FROM state JOIN merges ON token = left_token AND next_token = right_token
            WHERE NOT done
            GROUP BY word
        )
    ) USING (word)
    WHERE NOT done AND pos IS DISTINCT FROM left_pos
)
SELECT word, token FROM state WHERE done ORDER BY word, pos
"""

JOIN_PIECES_SQL = """
SELECT text, unhex(string_agg(coalesce(digits, 'EFBFBD'), '' ORDER BY pos)) AS piece
FROM text_tokens LEFT JOIN hex_pieces USING (token)
GROUP BY text
"""


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's ``pieces`` and the ``merges`` that combine two pieces into a longer one."""

    pieces: pa.RecordBatch
    merges: pa.RecordBatch
    pattern: str

    @classmethod
    def from_ranks(cls, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> Self:
        """Build a vocabulary from piece ranks, which are also token ids. Every byte needs one."""
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        if max(map(len, ranks)) > _MAX_PIECE_BYTES:
            raise ValueError(f"No piece may have more than {_MAX_PIECE_BYTES} bytes")
        if regex.compile(pattern).groups:
            raise ValueError("The split pattern may not have capturing groups")
        merges = [
            (ranks[piece[:split_at]], ranks[piece[split_at:]], rank)
            for piece, rank in ranks.items()
            for split_at in range(1, len(piece))
            if piece[:split_at] in ranks and piece[split_at:] in ranks
        ]
        columns = np.array(merges, np.int32).reshape(-1, 3).T.copy()
        return cls(
            pa.record_batch(
                {"token": pa.array(ranks.values(), pa.int32()), "piece": list(ranks)}
            ),
            pa.record_batch(list(columns), names=["left_token", "right_token", "rank"]),
            pattern,
        )

    @classmethod
    def read(cls, path: str, pattern: str = SPLIT_PATTERN) -> Self:
        """Load a local ``.tiktoken`` file. Executors receive the vocabulary with their tasks."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        ranks = {
            base64.b64decode(piece): int(rank) for piece, rank in filter(None, lines)
        }
        return cls.from_ranks(ranks, pattern)


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode the full ``text`` into a ``token_ids`` column, which is empty for null or empty text.

    No special tokens are used. Texts and words of any length are encoded in bounded chunks.
    All rows are preserved, and any existing ``token_ids`` column is replaced.
    """
    ids = map_texts(
        lambda chunks: map(_Codec(vocabulary).encode, chunks),
        "array<int>",
        max_bytes=_TEXT_BYTES_PER_STEP,
    )
    return limit_arrow_batch_size(docs).withColumn("token_ids", ids)


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column.

    A null array decodes to empty bytes, and an unknown id decodes to U+FFFD.
    """

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(_Codec(vocabulary).decode, batches)

    ids = F.col("token_ids").cast("array<int>")
    return encoded.withColumn("decoded", F.arrow_udf(decode_batches, "binary")(ids))


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Apply `encode` followed by `decode`, using one database per task instead of two."""

    def round_trip(chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _Codec(vocabulary)
        for ids in map(codec.encode, chunks):
            yield pa.StructArray.from_arrays(
                [ids, codec.decode(ids)], ["token_ids", "decoded"]
            )

    result = map_texts(
        round_trip,
        "token_ids array<int>, decoded binary",
        max_bytes=_TEXT_BYTES_PER_STEP,
    )
    return with_struct_fields(
        limit_arrow_batch_size(docs), result, "token_ids", "decoded"
    )


class _Codec:
    """Per-task BPE codec with an in-memory database and a cache of recently encoded words."""

    def __init__(self, vocabulary: Vocabulary):
        self._pattern = regex.compile(vocabulary.pattern)
        self._pieces = vocabulary.pieces
        self._byte_tokens = self._lookup(
            pa.array(bytes([byte]) for byte in range(256))
        ).to_numpy()
        self._db = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self._db.from_arrow(pa.table(vocabulary.merges)).create("merges")
        pieces = self._db.from_arrow(pa.table(vocabulary.pieces))
        pieces.select("token, hex(piece) AS digits").create("hex_pieces")
        self._forget()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        release_memory()
        words_by_text = [self._split(text) for text in texts.to_pylist()]
        words = pa.concat_arrays(words_by_text).cast(pa.binary()).dictionary_encode()
        tokens = self._tokens_of(words.dictionary).take(words.indices)
        word_offsets = counts_to_offsets(
            np.array([len(text_words) for text_words in words_by_text])
        )
        return to_list_array(tokens.values, tokens.offsets.to_numpy()[word_offsets])

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        counts = pc.list_value_length(ids).fill_null(0).to_numpy()
        text_indices = np.repeat(np.arange(len(ids), dtype=np.int32), counts)
        tokens = ids.flatten()
        parts: list[list[bytes]] = [[] for _ in counts]
        for start in range(0, len(tokens), _ROWS_PER_QUERY):
            rows = slice(start, start + _ROWS_PER_QUERY)
            positions = np.arange(len(tokens[rows]), dtype=np.int32)
            text_tokens = pa.table(
                {"text": text_indices[rows], "pos": positions, "token": tokens[rows]}
            )
            self._db.register("text_tokens", text_tokens)
            for text, piece in self._db.execute(JOIN_PIECES_SQL).fetchall():
                parts[text].append(piece)
        return pa.array(map(b"".join, parts), pa.binary())

    def _split(self, text: str) -> pa.Array:
        if len(text) <= _TEXT_BYTES_PER_STEP:
            return pa.array(self._pattern.findall(text), pa.string())
        words = (match[0] for match in self._pattern.finditer(text))
        chunks = [pa.array(chunk) for chunk in batched(words, _ROWS_PER_QUERY)]
        return pa.chunked_array(chunks, pa.string()).combine_chunks()

    def _forget(self) -> None:
        self._words = pa.array([], pa.binary())
        self._tokens = pa.array([], _TOKEN_LIST)

    def _remember(self, words: pa.Array, tokens: pa.Array) -> None:
        self._words = pa.concat_arrays([self._words, words])
        self._tokens = pa.concat_arrays([self._tokens, tokens])

    def _lookup(self, pieces: pa.Array) -> pa.Array:
        return self._pieces["token"].take(
            _lookup_word_indices(pieces, self._pieces["piece"])
        )

    def _tokens_of(self, words: pa.Array) -> pa.Array:
        """Encode distinct words using the cache. A word in the vocabulary maps to one token."""
        if self._words.nbytes + self._tokens.nbytes > _CACHE_BYTES:
            self._forget()
        uncached = words.filter(_lookup_word_indices(words, self._words).is_null())
        ids = self._lookup(uncached)
        in_vocab = uncached.filter(ids.is_valid())
        out_of_vocab = uncached.filter(ids.is_null())
        self._remember(
            in_vocab, to_list_array(ids.drop_null(), np.arange(len(in_vocab) + 1))
        )
        self._remember(out_of_vocab, self._contract_in_stretches(out_of_vocab))
        return self._tokens.take(_lookup_word_indices(words, self._words))

    def _contract_in_stretches(self, words: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(words)
        counts = -(-np.diff(offsets) // _SEGMENT_BYTES)
        starts = np.repeat(offsets[:-1], counts) + _SEGMENT_BYTES * concat_ranges(
            0, counts
        )
        segments = self._contract(to_binary_array(data, np.append(starts, len(data))))
        segments_by_word = to_list_array(segments, counts_to_offsets(counts))
        split_words = [
            list(map(deque, runs))
            for runs in segments_by_word.filter(counts > 1).to_pylist()
        ]
        reencoded: dict[BoundaryPair, list[int]] = {}
        while boundaries := list(
            {(a[-1], b[0]) for runs in split_words for a, b in pairwise(runs)}
        ):
            boundary_bytes = self.decode(pa.array(boundaries, _TOKEN_LIST))
            reencoded |= zip(
                boundaries, self._contract(boundary_bytes).to_pylist(), strict=True
            )
            split_words = [_resolve_boundaries(runs, reencoded) for runs in split_words]
        merged = pa.array((list(run) for (run,) in split_words), _TOKEN_LIST)
        positions = np.where(
            counts > 1, len(segments) + np.cumsum(counts > 1), np.cumsum(counts)
        )
        return pa.concat_arrays([segments, merged]).take(positions - 1)

    def _contract(self, segments: pa.Array) -> pa.Array:
        dict_array = segments.dictionary_encode()
        slices = bounded_slices(
            pc.binary_length(dict_array.dictionary).to_numpy(), _ROWS_PER_QUERY
        )
        tokens = pa.chunked_array(
            [self._query(dict_array.dictionary[s]) for s in slices], _TOKEN_LIST
        )
        return tokens.combine_chunks().take(dict_array.indices)

    def _query(self, words: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(words)
        lengths = np.diff(offsets)
        tokens = self._byte_tokens[data]
        next_tokens = np.roll(tokens, -1)
        next_tokens[offsets[1:] - 1] = -1
        columns = {
            "word": np.repeat(np.arange(len(words), dtype=np.int32), lengths),
            "pos": concat_ranges(0, lengths).astype(np.int32),
            "token": tokens,
            "next_token": next_tokens,
        }
        self._db.register("word_bytes", pa.table(columns))
        merged = self._db.execute(CONTRACT_PAIRS_SQL).fetchnumpy()
        return to_list_array(
            merged["token"], counts_to_offsets(np.bincount(merged["word"]))
        )


def _lookup_word_indices(words: pa.Array, known_words: pa.Array) -> pa.Array:
    """Return the index in ``known_words`` of each of the distinct ``words``, or null if absent.

    The hash table is built on ``words`` only, since it takes several times the size of its input.
    """
    matches = pc.index_in(known_words, words)
    indices = np.full(len(words), -1)
    indices[matches.drop_null().to_numpy()] = np.flatnonzero(matches.is_valid())
    return pa.array(indices, mask=indices < 0)


def _resolve_boundaries(
    runs: list[deque[int]], reencoded: Mapping[BoundaryPair, list[int]]
) -> list[deque[int]]:
    """Concatenate token runs at stable boundaries and replace unstable pairs with their encoding.

    This terminates because each replacement starts with an earlier merge than the pair it replaces.
    """
    processed, pending = [], runs[::-1]
    while pending:
        run = pending.pop()
        boundary = (processed[-1][-1], run[0]) if processed else None
        if boundary not in reencoded:
            processed.append(run)
        elif tuple(reencoded[boundary]) == boundary:
            processed[-1].extend(run)
        else:
            run.popleft()
            pending += filter(None, (run, deque(reencoded[boundary])))
            processed[-1].pop()
            if not processed[-1]:
                processed.pop()
    return processed
