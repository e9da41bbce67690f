"""Pack documents into fixed-length training sequences.

Documents are tokenised inside Spark tasks and cut into full windows plus one remainder. The
histogram of piece lengths (at most one entry per length, whatever the corpus size) is then
solved as a non-negative least squares problem: shallow combinations of lengths that fill a
window are the columns, their repeat counts the unknowns. Counts are rounded, what is left is
packed greedily, and every piece finds its sequence by its rank among pieces of its length.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.llm.bytepairs import PieceMerger, expand
from fleetlake.llm.words import distinct_words
from fleetlake.session import materialize

WINDOW = 2048
BIN = 8  # lengths are grouped by eight tokens when combinations are enumerated
END_ID = 1
TEXT_BLOCK = 4_000_000  # characters tokenised at once, to bound memory
# Letters that every library lower-cases alike and that no other characters join with.
PLAIN_LETTERS = "^[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+$"


def byte_letters() -> dict[int, int]:
    """Byte-level vocabularies write each byte as a visible character: itself where it is one in
    Latin-1, else the next free character from 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: b for b in visible} | {b: 256 + k for k, b in enumerate(hidden)}


class WordTokenizer:
    """Token ids of whole texts, encoding each distinct word of a block once.

    Exact for byte-level vocabularies with word endings that ignore case, drop white space and never
    join a run of letters with the signs after it. Words of plain letters, most of any text, are
    merged together as rows of a matrix; every other word takes the tokenizer's whole way.
    """

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        self.tokenizer, model = Tokenizer.from_str(vocabulary), json.loads(vocabulary)["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        merged, ids, ending = {a + b: rank for rank, (a, b) in enumerate(merges)}, model["vocab"], model["end_of_word_suffix"]
        # Merged tokens go by their rank, single bytes come after them.
        letters = [chr(c) for _, c in sorted(byte_letters().items())]
        singles = [*letters, *(c + ending for c in letters)]
        number = {c: len(merges) + i for i, c in enumerate(singles)} | merged
        pairs = {(number[a], number[b]): rank for rank, (a, b) in enumerate(merges)}
        numbers = np.arange(len(merges), len(merges) + 512, dtype=np.int32)
        self.merger = PieceMerger(pairs, numbers[:256], numbers[256:], [])
        self.ids = np.array([ids[a + b] for a, b in merges] + [ids.get(c, 0) for c in singles], np.uint32)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        words, place, bounds = distinct_words(texts)
        letters = pc.ascii_rtrim(words, characters=punctuation)
        plain = pc.match_substring_regex(letters, PLAIN_LETTERS)
        size = pc.if_else(plain, pc.binary_length(letters), 0)
        low = pc.utf8_lower(pc.if_else(plain, letters, "")).dictionary_encode()
        rest = pa.array([w[n:] for w, n in zip(words.cast(pa.binary()).to_pylist(), size.to_pylist())], pa.binary()).dictionary_encode()
        ids, counts = self.merger.encode_pieces(low.dictionary.cast(pa.binary()))
        ends = [e.ids for e in self.tokenizer.encode_batch_fast(rest.dictionary.cast(pa.string()).to_pylist(), add_special_tokens=False)]
        # Each word is its letters and what is left of it.
        parts = np.stack([low.indices.to_numpy(), len(counts) + rest.indices.to_numpy()], axis=1)[place].ravel()
        all_counts = np.concatenate([counts, np.fromiter(map(len, ends), np.int64, len(ends))])
        all_ids = np.concatenate([self.ids[ids], np.fromiter(chain.from_iterable(ends), np.uint32)])
        found = expand(all_ids, all_counts, parts)
        edges = np.concatenate([[0], np.cumsum(all_counts[parts])])[2 * bounds]
        return [found[a:b] for a, b in zip(edges[:-1], edges[1:])]


@lru_cache(maxsize=1)
def word_tokenizer(vocabulary: str) -> WordTokenizer:
    """One tokenizer per Python worker."""
    return WordTokenizer(vocabulary)


def blocks(texts: list[str]) -> Iterator[tuple[int, list[str]]]:
    """Consecutive runs of texts of bounded total size, each with its first index."""
    start, size = 0, 0
    for i, t in enumerate(texts):
        size += len(t)
        if size >= TEXT_BLOCK:
            yield start, texts[start : i + 1]
            start, size = i + 1, 0
    if start < len(texts):
        yield start, texts[start:]


def token_pieces(docs: DataFrame, vocabulary_path: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """One row per piece: doc_id, start, length, ids_crc32, doc_tokens.

    A null or empty text is a document of the end token alone. Repeated rows give repeated
    pieces. Extra columns are ignored.
    """
    with open(vocabulary_path, encoding="utf-8") as f:
        vocabulary = f.read()  # read once here: executors need no copy of the file
    kind = docs.schema["doc_id"].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(vocabulary)
        end = np.array([end_id], np.uint32)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            rows: list[tuple[int, int, int, int, int]] = []
            for first, block in blocks(texts):
                for i, ids in enumerate(tokenizer.encode(block), first):
                    ids = np.concatenate([ids, end])
                    for a in range(0, len(ids), window):
                        piece = ids[a : a + window]
                        rows.append((i, a, len(piece), zlib.crc32(piece.astype("<u4").tobytes()), len(ids)))
            cols = np.array(rows, np.int64).reshape(-1, 5)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(cols[:, 0])), *(pa.array(cols[:, k]) for k in range(1, 5))],
                names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"],
            )

    schema = f"doc_id {kind.simpleString()}, start long, length long, ids_crc32 long, doc_tokens long"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def combinations(units: int) -> np.ndarray:
    """All sets of one to three lengths (in bins) that fill a window of ``units`` bins exactly."""
    found = [(units, 0, 0)]
    found += [(a, units - a, 0) for a in range((units + 1) // 2, units)]
    found += [(a, b, units - a - b) for a in range(1, units - 1) for b in range(1, a + 1) if 0 < units - a - b <= b]
    return np.array(found)


def solve_counts(columns: np.ndarray, target: np.ndarray, rounds: int = 3) -> np.ndarray:
    """Non-negative least squares by an active set: repeat counts of ``columns`` whose summed
    lengths come closest to the histogram ``target``. ``rounds`` bounds the steps, as a multiple
    of the number of lengths; stopping early only leaves more to the greedy step."""
    n = len(target)
    matrix = np.zeros((n, len(columns)))
    for slot in columns.T:
        np.add.at(matrix, (slot, np.arange(len(columns))), 1)
    matrix[0] = 0
    x, active = np.zeros(len(columns)), np.zeros(len(columns), bool)
    for _ in range(rounds * n):
        gradient = np.where(active, -np.inf, matrix.T @ (target - matrix @ x))
        if gradient.max() <= 1e-6 * max(1.0, target.max()):
            break
        active[gradient.argmax()] = True
        while True:
            use = np.flatnonzero(active)
            part = matrix[:, use]
            best = np.linalg.solve(part.T @ part + 1e-9 * np.eye(len(use)), part.T @ target)
            if best.min() > 0:
                x[:] = 0
                x[use] = best
                break
            low = best <= 0
            step = (x[use][low] / np.maximum(x[use][low] - best[low], 1e-12)).min()
            x[use] += step * (best - x[use])
            active[use[low & (x[use] <= 1e-9)]] = False
            x[~active] = 0
            if not active.any():
                break
    return x


def packing_plan(histogram: dict[int, int], window: int = WINDOW, bin_size: int = BIN) -> list[tuple[int, int, int, int, int]]:
    """Rows (length, low, high, first_sequence, repeat): the pieces of this length ranked low to
    high - 1 go to sequence first_sequence + (rank - low) % repeat."""
    left = dict(histogram)
    used = dict.fromkeys(histogram, 0)
    plan, sequence = [], 0

    def take(length: int, n: int, first: int, repeat: int) -> None:
        plan.append((length, used[length], used[length] + n, first, repeat))
        used[length] += n
        left[length] -= n

    units = window // bin_size
    by_bin: dict[int, list[int]] = {}
    for length in sorted(left, reverse=True):
        by_bin.setdefault(-(-length // bin_size), []).append(length)
    target = np.array([sum(left[n] for n in by_bin.get(b, ())) for b in range(units + 1)], float)
    columns = combinations(units)
    counts = np.rint(solve_counts(columns, target)).astype(int)
    for k in np.argsort(-counts, kind="stable"):
        slots = [int(b) for b in columns[k] if b]
        there = [sum(left[n] for n in by_bin.get(b, ())) // slots.count(b) for b in slots]
        repeat = min(int(counts[k]), *there)
        if repeat <= 0:
            continue
        for b in slots:
            done = 0
            for length in by_bin[b]:
                if (n := min(left[length], repeat - done)) > 0:
                    take(length, n, sequence + done, n)
                    done += n
        sequence += repeat
    # The rest: fill from the longest piece down; a filling repeats while its lengths last, so
    # each step uses up a length and the steps are bounded by the window, not by the corpus.
    lengths = sorted((n for n in left if left[n]), reverse=True)
    while lengths:
        gap, filling = window, {}
        for n in lengths:
            if n <= gap and (fit := min(gap // n, left[n])):
                filling[n] = fit
                gap -= n * fit
        repeat = min(left[n] // fit for n, fit in filling.items())
        for n, fit in filling.items():
            take(n, fit * repeat, sequence, repeat)
        sequence += repeat
        lengths = [n for n in lengths if left[n]]
    return plan


def pack(docs: DataFrame, vocabulary_path: str, window: int = WINDOW, rows_per_bucket: int = 200_000) -> DataFrame:
    """Where every piece of every document lies: the columns of ``token_pieces`` with
    sequence_id and offset. An empty table gives an empty result.

    Pieces of one length are ranked in hashed buckets of about ``rows_per_bucket`` rows, so a
    length that most documents share is spread over many tasks.
    """
    spark = docs.sparkSession
    pieces = materialize(token_pieces(docs, vocabulary_path, window), "pieces")
    histogram = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}  # at most `window` rows
    plan = spark.createDataFrame(packing_plan(histogram, window) if histogram else [],
                                 "length long, low long, high long, first_sequence long, repeat long")
    buckets = sum(histogram.values()) // rows_per_bucket + 1
    pieces = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(buckets)))
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (pieces.groupBy("length", "bucket").count()
               .select("length", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base")))
    order = Window.partitionBy("length", "bucket").orderBy("doc_id", "start", "ids_crc32")
    ranked = (pieces.withColumn("rank", F.row_number().over(order) - 1)
              .join(offsets, ["length", "bucket"]).withColumn("rank", F.col("rank") + F.col("base")))
    # The plan has at most a few entries per length and combination: bounded by the window.
    p = F.broadcast(plan.withColumnRenamed("length", "plan_length"))
    placed = (ranked.join(p, (F.col("length") == F.col("plan_length")) & (F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high")))
              .withColumn("sequence_id", F.col("first_sequence") + (F.col("rank") - F.col("low")) % F.col("repeat")))
    inside = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "start", "ids_crc32", "rank")
    return placed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
        F.coalesce(F.sum("length").over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("offset"),
    )


def vocabulary_file(folder: str | None = None) -> str:
    """The word-level vocabulary in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
