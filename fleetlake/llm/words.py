"""Numbers per word of many texts at once, computed once for each distinct word."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_CHARS = 4_000_000  # characters handled at once, to bound a task's memory
MEMO_WORDS = 1_000_000  # words remembered before the memo starts afresh


def text_blocks(texts: list[str]) -> Iterator[tuple[int, list[str]]]:
    """Consecutive runs of texts of bounded total size, each with the index of its first text."""
    start, size = 0, 0
    for i, t in enumerate(texts):
        size += len(t)
        if size >= BLOCK_CHARS:
            yield start, texts[start : i + 1]
            start, size = i + 1, 0
    if start < len(texts):
        yield start, texts[start:]


def split_words(texts: list[str]) -> tuple[list[str], np.ndarray]:
    """All words of the texts between ASCII white space, and where each text's words begin and end."""
    for space in "\n\t\r\x0b\x0c":
        texts = [t.replace(space, " ") for t in texts]
    split = [[w for w in t.split(" ") if w] if "  " in t or t[:1] == " " or t[-1:] in " " else t.split(" ") for t in texts]
    return [w for s in split for w in s], np.cumsum([0, *map(len, split)])


def distinct_words(texts: list[str]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The same words as distinct ones (with some white space among them), the place of each word
    in that list, and where each text's words begin and end."""
    coded = [t.encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b"\n".join([b"", *coded, b""]), np.uint8)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    # Where white space ends or begins: words and gaps take turns, a word first.
    edges = (np.flatnonzero(space[1:] != space[:-1]) + 1).astype(np.int32)
    runs = pa.Array.from_buffers(pa.string(), max(0, len(edges) - 1), [None, pa.py_buffer(edges), pa.py_buffer(data)])
    found = runs.dictionary_encode()
    text_starts = np.cumsum([1, *(len(c) + 1 for c in coded)])
    return found.dictionary, found.indices.to_numpy()[::2], np.searchsorted(edges[::2], text_starts)


BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so that its powers can be undone


def word_hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of every word, from running sums over the bytes of all."""
    data = np.frombuffer("".join(words.to_pylist()).encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint64)
    ends = np.cumsum(pc.binary_length(words).to_numpy(zero_copy_only=False))
    powers = np.cumprod(np.full(len(data) + 1, BASE))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * powers[:-1])])
    starts = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
    # Each word's sum is brought to the same power, whatever its place.
    back = np.cumprod(np.full(len(data) + 1, np.uint64(pow(int(BASE), -1, 1 << 64))))
    found = (sums[ends] - sums[starts]) * back[starts]
    found = (found ^ (found >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return found ^ (found >> np.uint64(32))


class WordValues:
    """Remembers an array row per distinct word; ``compute`` makes the rows of new words."""

    def __init__(self, compute: Callable[[list[str]], np.ndarray]):
        self.compute, self.index, self.rows = compute, {}, None

    def __call__(self, words: list[str]) -> np.ndarray:
        if len(self.index) > MEMO_WORDS:
            self.index, self.rows = {}, None
        if new := list(set(words) - self.index.keys()):
            rows = self.compute(new)
            self.rows = rows if self.rows is None else np.concatenate([self.rows, rows])
            self.index.update(zip(new, range(len(self.index), len(self.index) + len(new))))
        if self.rows is None:
            return self.compute([])
        return self.rows[np.fromiter(map(self.index.__getitem__, words), np.int64, len(words))]
