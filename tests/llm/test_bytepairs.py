"""Token ids against the tiktoken library, and the round trip to the text's bytes."""

import random

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from fleetlake.llm import bytepairs

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PARTS = ["'", "s", "t", "re", "ve", "ll", "d", " ", "  ", "\n", "\t", "a", "é", "漢", "12", "!", "　", "\x85", "\x1c", "\U0001f600", "࢏", "the", "ing", "\x00"]


@pytest.fixture(scope="module")
def tokens():
    return bytepairs.read_tokens(bytepairs.rank_file())


@pytest.fixture(scope="module")
def library(tokens):
    ranks = {token: rank for rank, token in enumerate(tokens)}
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_the_library(tokens, library):
    draw = random.Random(7)
    texts = ["", None, "'re'll x", "x" * 700, "ab" * 3000 + " " * 900 + "!" * 500]
    texts += ["".join(draw.choices(PARTS, k=draw.randint(0, 40))) for _ in range(3000)]
    got = bytepairs.Encoder(tokens, bytepairs.character_kinds())(pa.array(texts, pa.string())).to_pylist()
    assert got == [library.encode_ordinary(t or "") for t in texts]


def test_round_trip(spark, tokens):
    texts = ["", None, "A day's work.\n\n  Done", "über 100€", "A day's work.\n\n  Done", "z" * 100_000]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    encoded = docs.withColumn("found", bytepairs.encode(F.col("text"), tokens))
    rows = encoded.withColumn("bytes", bytepairs.decode(F.col("found"), tokens)).orderBy("doc_id").collect()
    assert [bytes(r.bytes).decode() for r in rows] == [t or "" for t in texts]
    assert rows[0].found == [] and rows[2].found == rows[4].found and rows[0].ids == "own"
    only_empty = docs.where("doc_id < 2").select(bytepairs.decode(bytepairs.encode(F.col("text"), tokens), tokens).alias("bytes"))
    assert [bytes(r.bytes) for r in only_empty.collect()] == [b"", b""]
