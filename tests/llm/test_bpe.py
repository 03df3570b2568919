import os
import random
from hashlib import sha256

import pyarrow as pa
import pytest
import tiktoken

from stemwood.llm import bpe
from stemwood.llm.bpe import (
    SPLIT_PATTERN,
    Vocabulary,
    decode,
    encode,
    encode_and_decode,
)
from stemwood.llm.queries import RANKS_FILE, bpe_round_trip
from tests.llm.corpora import collect_by_id, documents, prose


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))


def edge_case_texts():
    rng = random.Random(6)
    alphabet = "ab 'stl\n\t\r\0\x1c\x85\xa0\u2028\u3000é中😀\u0301½٣1.-"
    return [
        *(
            None,
            "",
            " ",
            "I'll say it's  DONE.\n\n",
            "<|endoftext|>",
            "aaaaa",
            "   x   ",
        ),
        *("a" * size for size in (31, 32, 33, 254, 255, 256, 257, 30_001)),
        "".join(rng.choices("etaoinshr", k=20_000)),
        "".join(map(chr, range(0x0700))),
        "中文没有空格" * 200,
        prose(rng, 800_000),
        *("".join(rng.choices(alphabet, k=40)) for _ in range(300)),
    ]


def build_tiktoken_encoding(vocabulary):
    ranks = dict(
        zip(vocabulary.pieces["piece"].tolist(), vocabulary.pieces["token"].tolist())
    )
    return tiktoken.Encoding(
        "t", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_report_digests_match_tiktoken(spark, data_dir, vocabulary):
    reference = build_tiktoken_encoding(vocabulary)
    expected = {}
    for doc_id, text in collect_by_id(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "text"
    ).items():
        ids = reference.encode_ordinary(text or "")
        contents = " ".join(map(str, ids)).encode(), reference.decode_bytes(ids)
        expected[doc_id] = (
            len(ids),
            *(sha256(content).hexdigest() for content in contents),
        )
    report = bpe_round_trip(spark, data_dir)
    assert collect_by_id(report, "n_tokens", "ids_sha256", "decoded_sha256") == expected


@pytest.mark.parametrize("seed", range(5))
def test_merges_across_chunk_boundaries_for_any_rank_order(seed):
    rng = random.Random(seed)
    pieces = [bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(40)]
    pieces = dict.fromkeys([*(bytes([byte]) for byte in range(256)), *pieces])
    random_vocabulary = Vocabulary.from_ranks(
        {piece: rank for rank, piece in enumerate(pieces)}
    )
    words = ["".join(rng.choices("ab", k=rng.randint(1, 300))) for _ in range(100)]
    words += ["b" + "a" * 999, "a" + "ab" * 500]
    actual = bpe._Codec(random_vocabulary).encode(pa.array(words)).to_pylist()
    assert actual == build_tiktoken_encoding(random_vocabulary).encode_ordinary_batch(
        words
    )


def test_token_ids_match_tiktoken_and_round_trip(spark, vocabulary):
    reference = build_tiktoken_encoding(vocabulary)
    texts = edge_case_texts()
    result = encode_and_decode(documents(spark, enumerate(texts)), vocabulary)
    for doc_id, actual in collect_by_id(result, "token_ids", "decoded").items():
        text = texts[doc_id] or ""
        assert actual == (reference.encode_ordinary(text), text.encode()), repr(
            text[:60]
        )


def test_merges_leftmost_lowest_rank_pair_first(spark):
    ranks = {bytes([byte]): byte for byte in range(256)} | {
        b"bc": 256,
        b"aa": 257,
        b"ab": 258,
    }
    encoded = encode(
        documents(spark, [(1, "aaabc"), (2, "abab")]), Vocabulary.from_ranks(ranks)
    )
    assert collect_by_id(encoded, "token_ids") == {1: [257, 97, 256], 2: [258, 258]}


def test_preserves_all_rows_and_overwrites_conflicting_columns(spark, vocabulary):
    docs = documents(spark, [(None, "né"), (1, "né"), (1, "né")])
    docs = docs.selectExpr("*", "0 AS token_ids", "0 AS decoded")
    result = decode(encode(docs, vocabulary), vocabulary)
    assert result.columns == docs.columns
    assert [row.decoded for row in result.collect()] == ["né".encode()] * 3
    assert encode_and_decode(documents(spark, []), vocabulary).collect() == []


def test_decode_handles_null_and_unknown_ids(spark, vocabulary):
    rows = [(1, None), (2, []), (3, [64, 10**6, None, 65])]
    decoded = decode(
        spark.createDataFrame(rows, "doc_id long, token_ids array<int>"), vocabulary
    )
    assert collect_by_id(decoded, "decoded") == {1: b"", 2: b"", 3: "a��b".encode()}
