"""Byte-level byte-pair encoding of whole texts, and decoding, with numpy and Arrow.

A text is cut into pieces (words with the space before them, numbers, signs, white space). Each
distinct piece of a batch is encoded once: pieces of similar length lie in one padded matrix, a
row each, and every round merges the leftmost pair of lowest rank in every row. Finished rows
leave the matrix. Ids equal those of the tiktoken library without special tokens.

Texts of any length are handled, in blocks of bounded size; a null text counts as empty, and an
empty text has no ids. Repeated texts get equal ids. Extra columns don't matter, since both
operators are column expressions.
"""

from __future__ import annotations

import os
from base64 import b64decode
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlake.llm.words import text_blocks

OTHER, LETTER, NUMBER, SPACE, TEXT_END = range(5)
NO_MERGE = np.int32(2**31 - 1)
LONGEST_ROW = 256  # bytes; longer pieces are merged one by one with a heap
CELLS = 4_000_000  # cells of one matrix, to bound memory
SHORT_ENDINGS, LONG_ENDINGS = "stmd", ("re", "ve", "ll")  # after an apostrophe: 's, 're and so on


def rank_file(folder: str | None = None) -> str:
    """The ranks for many languages in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def read_tokens(path: str) -> list[bytes]:
    """The bytes of every token of a rank file, by rank."""
    with open(path, "rb") as lines:
        ranks = {int(rank): b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranks[r] for r in range(len(ranks))]


def character_kinds() -> np.ndarray:
    """Letter, number, white space or other, for every code point, as tiktoken sees it (libraries
    differ in the version of Unicode they know)."""
    kinds = np.zeros(0x110000, np.uint8)
    single_bytes = {bytes([b]): b for b in range(256)}
    valid = [*range(0xD800), *range(0xE000, 0x110000)]
    for kind, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE, r"\s")):
        splitter = tiktoken.Encoding("kinds", pat_str=pattern, mergeable_ranks=single_bytes, special_tokens={})
        found = bytes(splitter.encode_ordinary("".join(map(chr, valid)))).decode()
        kinds[np.frombuffer(found.encode("utf-32-le"), np.uint32)] = kind
    return kinds


def piece_starts(codes: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Where pieces start, as a mask over the characters of texts that end with a TEXT_END each.

    A piece is a run of one kind with a plain space before it, if there is one. White space before
    a word keeps together but for its last character. 's, 't, 're, 've, 'm, 'll and 'd stand alone
    where a piece starts with the apostrophe.
    """
    starts = np.ones(len(codes) + 3, bool)
    starts[1 : len(codes)] = (kinds[1:] != kinds[:-1]) | (kinds[1:] == TEXT_END)
    last = np.flatnonzero((kinds[:-1] == SPACE) & (kinds[1:] < SPACE))
    starts[last] = True
    starts[last[codes[last] == ord(" ")] + 1] = False
    quotes = np.flatnonzero((codes == ord("'")) & starts[: len(codes)])
    letters = [codes[np.minimum(quotes + k, len(codes) - 1)] for k in (1, 2)]
    short = quotes[np.isin(letters[0], [*map(ord, SHORT_ENDINGS)])]
    long = quotes[np.logical_or.reduce([(letters[0] == ord(a)) & (letters[1] == ord(b)) for a, b in LONG_ENDINGS])]
    for found, length in ((short, 2), (long, 3)):
        starts[found + 1] = False
        starts[found + length] = True
    return starts[: len(codes)]


class PairRanks:
    """Ranks of merged token pairs in an open hash table, looked up for whole arrays at once. A
    merged pair's rank is also its id."""

    def __init__(self, pairs: dict[tuple[int, int], int]):
        self.bits = max(8, (8 * len(pairs)).bit_length())
        self.keys, self.ranks = np.full(1 << self.bits, -1), np.full(1 << self.bits, NO_MERGE)
        keys = np.array([a << 32 | b for a, b in pairs], np.int64)
        ranks, slots = np.array([*pairs.values()], np.int32), self.slot(keys)
        while len(keys):  # those that lose a slot to another key try the next one
            free = self.keys[slots] == -1
            self.keys[slots[free]] = keys[free]
            won = free & (self.keys[slots] == keys)
            self.ranks[slots[won]] = ranks[won]
            keys, ranks, slots = keys[~won], ranks[~won], (slots[~won] + 1) % len(self.keys)

    def slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each merged pair; NO_MERGE where there is none or a side is padding (-1)."""
        keys = left.astype(np.int64) << 32 | right
        found, slots = np.full(keys.shape, NO_MERGE), self.slot(keys)
        open_ = np.flatnonzero((left.ravel() >= 0) & (right.ravel() >= 0))
        keys, slots, flat = keys.ravel()[open_], slots.ravel()[open_], found.reshape(-1)
        while len(open_):
            there = self.keys[slots]
            hit = there == keys
            flat[open_[hit]] = self.ranks[slots[hit]]
            on = ~hit & (there != -1)
            open_, keys, slots = open_[on], keys[on], (slots[on] + 1) % len(self.keys)
        return found


class PieceMerger:
    """Token ids of distinct pieces. ``of_byte`` has the id of each byte, ``of_last`` of a byte that
    ends a piece; pieces listed in ``whole`` are one token each, by place in that list."""

    def __init__(self, pairs: dict[tuple[int, int], int], of_byte: np.ndarray, of_last: np.ndarray, whole: list[bytes]):
        self.pairs, self.of_byte, self.of_last, self.tokens = PairRanks(pairs), of_byte, of_last, pa.array(whole, pa.binary())

    def merge_rows(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The merged rows of a matrix of ids padded with -1, and their lengths."""
        merged, lengths = np.full_like(rows, -1), np.zeros(len(rows), np.int64)
        index, ranks = np.arange(len(rows)), self.pairs(rows[:, :-1], rows[:, 1:])
        while len(index):
            at = ranks.argmin(axis=1)  # the first of equal ranks is the leftmost
            best = ranks[np.arange(len(index)), at]
            done = best == NO_MERGE
            merged[index[done], : rows.shape[1]] = rows[done]
            lengths[index[done]] = (rows[done] >= 0).sum(axis=1)
            index, rows, ranks, at, best = index[~done], rows[~done], ranks[~done], at[~done], best[~done]
            if not len(index) or rows.shape[1] == 2:  # a row of two tokens has become one
                merged[index, 0], lengths[index] = best, 1
                break
            each, width = np.arange(len(index)), rows.shape[1]
            source = np.arange(width - 1)
            rows = np.take_along_axis(rows, source + (source > at[:, None]), 1)
            rows[each, at] = best
            ranks = np.take_along_axis(ranks, source[:-1] + (source[:-1] > at[:, None]), 1)
            # Only the pairs beside the new token have changed.
            right = at < width - 2
            ranks[each[right], at[right]] = self.pairs(best[right], rows[each[right], at[right] + 1])
            left = at > 0
            ranks[each[left], at[left] - 1] = self.pairs(rows[each[left], at[left] - 1], best[left])
        return merged, lengths

    def merge_long(self, piece: bytes) -> list[int]:
        """The same for one very long piece, in time that grows little faster than its length."""
        ids = self.of_byte[np.frombuffer(piece, np.uint8)]
        ids[-1] = self.of_last[piece[-1]]
        ranks, ids = self.pairs(ids[:-1], ids[1:]).tolist(), ids.tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        heap = [(r, i) for i, r in enumerate(ranks) if r != NO_MERGE]
        ranks.append(NO_MERGE)
        heapify(heap)
        rank_of = lambda a, b: int(self.pairs(np.array([a]), np.array([b]))[0])
        known: dict[tuple[int, int], int] = {}
        while heap:
            rank, i = heappop(heap)
            if ranks[i] != rank:
                continue  # merged or changed since
            gone = after[i]
            ids[i], ids[gone], ranks[gone] = rank, -1, NO_MERGE
            after[i] = after[gone]
            if after[i] < len(ids):
                before[after[i]] = i
            for k in (before[i], i):
                if k < 0:
                    continue
                if after[k] < len(ids):
                    pair = ids[k], ids[after[k]]
                    if pair not in known:
                        known[pair] = rank_of(*pair)
                    ranks[k] = known[pair]
                else:
                    ranks[k] = NO_MERGE
                if ranks[k] != NO_MERGE:
                    heappush(heap, (ranks[k], k))
        return [t for t in ids if t >= 0]

    def encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct pieces one after another, and how many each has."""
        whole = pc.fill_null(pc.index_in(pieces, value_set=self.tokens), -1).to_numpy(zero_copy_only=False)
        size = pc.binary_length(pieces).to_numpy(zero_copy_only=False)
        start = np.frombuffer(pieces.buffers()[1], np.int32)[pieces.offset :][: len(pieces)]
        data = np.frombuffer(pieces.buffers()[2], np.uint8)
        counts, parts, owners = np.where(whole >= 0, 1, 0), [whole[whole >= 0]], [np.flatnonzero(whole >= 0)]
        width = 4
        shortest = 0
        while width <= LONGEST_ROW:
            bucket = np.flatnonzero((whole < 0) & (size > shortest) & (size <= width))
            for rows in np.array_split(bucket, len(bucket) * width // CELLS + 1):
                columns = np.arange(width)
                inside = columns < size[rows, None]
                bytes_ = data[np.where(inside, start[rows, None] + columns, 0)]
                ids = np.where(columns < size[rows, None] - 1, self.of_byte[bytes_], np.where(inside, self.of_last[bytes_], np.int32(-1)))
                ids, counts[rows] = self.merge_rows(ids)
                parts.append(ids[ids >= 0])
                owners.append(np.repeat(rows, counts[rows]))
            shortest, width = width, width * 2
        for row in np.flatnonzero((whole < 0) & (size > LONGEST_ROW)):
            ids = self.merge_long(data[start[row] : start[row] + size[row]].tobytes())
            counts[row] = len(ids)
            parts.append(np.array(ids))
            owners.append(np.full(len(ids), row))
        order = np.argsort(np.concatenate(owners), kind="stable")
        return np.concatenate(parts).astype(np.int32)[order], counts


class Encoder(PieceMerger):
    """Token ids of texts for one list of tokens."""

    def __init__(self, tokens: list[bytes], kinds: np.ndarray):
        rank = {t: r for r, t in enumerate(tokens)}
        pairs = {(rank[t[:i]], rank[t[i:]]): r for t, r in rank.items() for i in range(1, len(t)) if t[:i] in rank and t[i:] in rank}
        of_byte = np.array([rank.get(bytes([b]), 0) for b in range(256)], np.int32)
        super().__init__(pairs, of_byte, of_byte, tokens)
        self.kinds = kinds

    def encode_block(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of texts one after another, and how many each has."""
        joined = "\n".join([*texts, ""])
        codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        ends = np.cumsum([len(t) + 1 for t in texts]) - 1
        kinds = self.kinds[codes]
        kinds[ends] = TEXT_END
        starts = np.flatnonzero(piece_starts(codes, kinds))
        places = np.concatenate([[0], np.cumsum(1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF))])
        offsets = places[np.append(starts, len(codes))].astype(np.int32)
        pieces = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(joined.encode())])
        coded = pieces.dictionary_encode()
        ids, counts = self.encode_pieces(coded.dictionary)
        piece = coded.indices.to_numpy()
        first = np.cumsum(counts) - counts
        count = np.where(kinds[starts] == TEXT_END, 0, counts[piece])
        shift = np.repeat(first[piece] - (np.cumsum(count) - count), count)
        total = np.concatenate([[0], np.cumsum(count)])
        return ids[shift + np.arange(len(shift))], np.diff(total[np.searchsorted(starts, ends)], prepend=0)

    def __call__(self, texts: pa.Array) -> pa.Array:
        blocks = [self.encode_block(block) for _, block in text_blocks([t or "" for t in texts.to_pylist()])]
        ids = np.concatenate([np.zeros(0, np.int32), *(b[0] for b in blocks)])
        offsets = np.cumsum(np.concatenate([[0], *(b[1] for b in blocks)])).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, ids)


def expand(ids: np.ndarray, counts: np.ndarray, pieces: np.ndarray) -> np.ndarray:
    """The ids of a sequence of pieces, from the ids and counts of the distinct ones."""
    first, count = (np.cumsum(counts) - counts)[pieces], counts[pieces]
    return ids[np.repeat(first - (np.cumsum(count) - count), count) + np.arange(count.sum())]


def encode(text: Column, tokens: list[bytes]) -> Column:
    """The token ids of a text column, an array; ``tokens`` as from ``read_tokens``."""
    kinds, encoder = character_kinds(), []

    @F.arrow_udf("array<int>")
    def token_ids(texts: pa.Array) -> pa.Array:
        if not encoder:
            encoder.append(Encoder(tokens, kinds))
        return encoder[0](texts)

    return token_ids(text)


def decode(ids: Column, tokens: list[bytes]) -> Column:
    """The bytes that an array column of token ids stands for; none for null."""

    @F.arrow_udf("binary")
    def token_bytes(lists: pa.Array) -> pa.Array:
        joined = pa.array(tokens, pa.binary()).take(lists.flatten())
        places = np.frombuffer(joined.buffers()[1], np.int32)
        counts = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
        offsets = places[np.concatenate([[0], np.cumsum(counts)])]
        return pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(offsets), joined.buffers()[2]])

    return token_bytes(ids)
