"""Tests for byte-level BPE: parity with tiktoken and round-trip decoding."""

import os
import struct
from hashlib import sha256
from itertools import product
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex
import tiktoken
from pyspark.sql import functions as F

from merchfeed.llm import corpus, queries
from merchfeed.llm.byte_bpe import Tokenizer, read_ranks
from merchfeed.llm.pre_tokens import (
    SPLIT_PATTERN,
    build_character_classes,
    pre_tokenize,
)
from tests.llm.support import create_documents, generate_text, with_conflicting_columns
from tests.support import to_multiset

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def build_encoding(ranks) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def assert_round_trip(spark, ranks, texts) -> None:
    tokenizer = Tokenizer(ranks)
    reference = build_encoding(ranks)
    docs_df = with_conflicting_columns(create_documents(spark, texts))
    encoded_df = docs_df.select(tokenizer.encode(F.col("text")).alias("ids"))
    result = encoded_df.withColumn("decoded", tokenizer.decode(F.col("ids"))).toArrow()

    assert result["ids"].to_pylist() == [
        reference.encode_ordinary(text or "") for text in texts
    ]
    assert result["decoded"].to_pylist() == [(text or "").encode() for text in texts]


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(Path(os.environ["TOKENIZER_DIR"], corpus.VOCABULARY_FILE))


def test_pre_tokenize_matches_split_regex():
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product("'slreé1. \n", repeat=length)
    ]
    actual = pre_tokenize(pa.array(texts), build_character_classes()).cast(
        pa.list_(pa.string())
    )

    assert actual.to_pylist() == list(map(regex.compile(SPLIT_PATTERN).findall, texts))


def test_edge_case_texts_match_tiktoken(spark, ranks):
    rng = Random(1)
    fragments = [
        *" \n\t\r\0\x1c\x85\xa0 ﻿▁'aA1é́中😀",
        "'ll",
        "  ",
        "<|endoftext|>",
        "<unk>",
    ]
    random_texts = ["".join(rng.choices(fragments, k=30)) for _ in range(500)]
    long_texts = [generate_text(100_000, 2), "a" * 20_001, " " * 5000 + "x"]

    assert_round_trip(
        spark, ranks, [None, "", "same", "same", *random_texts, *long_texts]
    )


def test_unicode_splitting_matches_tiktoken(spark, ranks):
    code_points = [*range(0xD800), *range(0xE000, 0x40000)]
    texts = [
        "".join(f"{chr(c)}'s" for c in code_points[i : i + 500])
        for i in range(0, len(code_points), 500)
    ]
    assert_round_trip(spark, ranks, texts)


def test_handles_rank_gaps_and_tokens_unreachable_by_merges(spark):
    ranks = BYTE_RANKS | {b"aa": 300, b"ab": 301, b"xyz": 400}
    assert_round_trip(spark, ranks, ["aaab", "abab aaa", "xyz", "xyzz"])


def test_encode_checked_uses_single_python_eval_node(spark, ranks):
    texts = [None, "", "it's 中😀", generate_text(100_000, 3)]
    encoded = Tokenizer(ranks).encode_checked(F.col("text")).alias("encoded")
    result_df = create_documents(spark, texts).select(encoded).select("encoded.*")

    assert (
        result_df._jdf.queryExecution().sparkPlan().toString().count("EvalPython") == 1
    )
    assert result_df.collect() == [
        (build_encoding(ranks).encode_ordinary(t or ""), True) for t in texts
    ]


def test_unknown_ids_decode_to_null(spark):
    tokenizer = Tokenizer(BYTE_RANKS | {b"aa": 300})
    id_lists = [[300, 98], [], None, [299], [-1], [97, None], [10**6]]
    array_df = spark.createDataFrame([(ids,) for ids in id_lists], "ids array<int>")
    packed_df = spark.createDataFrame([(b"a\0\0\0",), (b"a\0",), (None,)], "ids binary")

    decoded_df = array_df.select(tokenizer.decode(F.col("ids")))
    assert to_multiset(decoded_df) == {(b"aab",): 1, (b"",): 1, (None,): 5}
    assert to_multiset(packed_df.select(tokenizer.decode(F.col("ids"), True))) == {
        (b"a",): 1,
        (None,): 2,
    }


def test_ranks_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 single bytes"):
        Tokenizer({b"a": 0})


def test_digests_match_tiktoken_on_realistic_documents(spark, ranks, sample_dir):
    encode = build_encoding(ranks).encode_ordinary

    def compute_digests(doc: dict) -> tuple:
        ids = encode(doc["text"])
        packed = struct.pack(f"<{len(ids)}I", *ids)
        return (
            len(ids),
            sha256(packed).hexdigest(),
            sha256(doc["text"].encode()).hexdigest(),
        )

    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    expected = to_multiset((doc["doc_id"], *compute_digests(doc)) for doc in docs)
    assert to_multiset(queries.token_round_trip(spark, sample_dir)) == expected


def test_empty_input_returns_no_tokens(spark, corpus_of):
    assert queries.token_round_trip(spark, corpus_of()).collect() == []
