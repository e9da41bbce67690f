"""Find and remove documents that contain benchmark questions, also with other numbers or names.

Words become template tokens: numbers, units and names turn into typed placeholders, the rest is
compared without case and surrounding signs. A capitalised word that opens a sentence may be a name
or not, so texts are read both ways, and once more word for word. Windows of tokens are hashed and
joined with the windows of the benchmark. Matches on one alignment, or on neighbouring ones, are then
checked: enough of the question must be covered, and the placeholders must be filled consistently,
each value of the question always standing for one value of the document.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.words import distinct_words, split_words, text_blocks, word_hashes

WINDOW = 8  # tokens per hashed window
LEAST_LITERAL = 4  # of these, tokens that are no placeholders; windows with fewer match word for word
MOVED_WORDS = 3  # words put in or left out at one place of a copy
COVERED_WORDS = 13  # aligned words that make a leak, or the whole of a shorter question
BENCHMARK_CHARS = 50_000_000  # benchmark text held by a task at once; more is done in blocks
NUMBER = r"[+-]?[0-9][0-9.,:/%+-]*"
NUMBER_WITH_UNIT = r"[+-]?[0-9][0-9.,]*[a-z%°]{1,4}"
UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilograms pound pounds ounce ounces ml l "
    "liter liters litre litres gallon gallons second seconds minute minutes hour hours day days week weeks month months "
    "year years dollar dollars cent cents euro euros percent degrees watts volts".split()
)
SIGNS = ".,;:!?'\"()[]{}#*$%&|<>_-/\\"
STEP = np.uint64(0x9E3779B97F4A7C15)
NUMBER_CODE, UNIT_CODE, NAME_CODE = 1, 2, 3
NAMED, PLAIN, EXACT = 0, 1, 2  # readings: sentences may open with a name, they never do, no placeholders


def word_codes(words: pa.Array) -> np.ndarray:
    """Per word: its code where a capital makes a name, its code where it does not, the code of the
    word itself, and whether it ends a sentence."""
    bare = pc.utf8_trim(words, characters=SIGNS)
    low = pc.utf8_lower(bare)
    fits = lambda column, pattern: pc.match_substring_regex(column, f"^(?:{pattern})$")
    number = pc.or_(fits(bare, NUMBER), fits(low, NUMBER_WITH_UNIT))
    name = pc.and_(pc.utf8_is_upper(pc.utf8_slice_codeunits(bare, 0, 1)), pc.utf8_is_lower(pc.utf8_slice_codeunits(bare, 1)))
    number, unit, name = (x.to_numpy(zero_copy_only=False) for x in (number, pc.is_in(low, value_set=pa.array(UNITS)), name))
    exact = word_hashes(pc.if_else(pc.equal(low, ""), words, low)) | np.uint64(8)  # apart from the codes of placeholders
    start = np.where(number, np.uint64(NUMBER_CODE), np.where(unit, np.uint64(UNIT_CODE), exact))
    code = np.where(name & ~number & ~unit, np.uint64(NAME_CODE), start)
    ends = pc.match_substring_regex(words, "[.!?:|]$").to_numpy(zero_copy_only=False)
    return np.stack([code, start, exact, ends.astype(np.uint64)], axis=1)


def templates(found: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The token of every word in each reading, from the words' codes; ``first`` marks words that
    open a text."""
    starts = first.copy()
    starts[1:] |= found[:-1, 3] > 0
    return np.stack([found[:, 0], np.where(starts, found[:, 1], found[:, 0]), found[:, 2]])


def windows(tokens: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each window of tokens, and how many of its tokens are placeholders."""
    n = len(tokens) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    mixed = (tokens ^ (tokens >> np.uint64(29))) * STEP
    h = np.zeros(n, np.uint64)
    for k in range(size):
        h = h * np.uint64(0x100000001B3) + mixed[k : k + n]
    slots = np.cumsum(np.concatenate([[0], tokens <= NAME_CODE]))
    return h ^ (h >> np.uint64(32)), slots[size:] - slots[:-size]


class Questions:
    """The windows of a block of benchmark texts, ready to be looked up."""

    def __init__(self, texts: list[str]):
        self.words = [split_words([t])[0] for t in texts]
        self.tokens = [templates(word_codes(pa.array(w, pa.string())), np.arange(len(w)) == 0) if w else np.zeros((3, 0), np.uint64) for w in self.words]
        self.tables = {}
        for size in sorted({min(WINDOW, len(w)) for w in self.words} - {0}):
            rows = []
            for i, tokens in enumerate(self.tokens):
                if min(WINDOW, tokens.shape[1]) == size:
                    found = []
                    for reading in self.readings(size):
                        h, slots = windows(tokens[reading], size)
                        at = np.flatnonzero(slots <= size - LEAST_LITERAL) if reading != EXACT else np.arange(len(h))
                        found.append(np.stack([h[at], np.full(len(at), i, np.uint64), at.astype(np.uint64)]))
                    rows.append(np.unique(np.concatenate(found, axis=1), axis=1))
            table = np.concatenate(rows, axis=1)
            table = table[:, np.argsort(table[0], kind="stable")]
            seen = np.zeros(1 << 22, bool)  # quick test that most windows fail
            seen[table[0] & np.uint64((1 << 22) - 1)] = True
            self.tables[size] = table, seen

    @staticmethod
    def readings(size: int) -> tuple[int, ...]:
        """A question shorter than a window says too little without its numbers and names."""
        return (NAMED, PLAIN, EXACT) if size == WINDOW else (EXACT,)

    def leaks(self, texts: list[str]) -> Iterator[tuple[int, int, int, int]]:
        """(text, question, first word, covered words) of every leak in the texts."""
        distinct, place, bounds = distinct_words(texts)
        if not len(place):
            return
        first = np.zeros(len(place), bool)
        first[bounds[:-1][np.diff(bounds) > 0]] = True
        tokens = templates(word_codes(distinct)[place], first)
        word = lambda k: distinct[place[k]].as_py()
        # Per text and question: per shift between the two, the covered words in each reading.
        hits = defaultdict(lambda: defaultdict(lambda: (set(), set(), set())))
        for size, (table, seen) in self.tables.items():
            for reading in self.readings(size):
                h, _ = windows(tokens[reading], size)
                maybe = np.flatnonzero(seen[h & np.uint64((1 << 22) - 1)])
                low, high = (np.searchsorted(table[0], h[maybe], side) for side in ("left", "right"))
                for at, a, b in zip(maybe[high > low], low[high > low], high[high > low]):
                    text = int(np.searchsorted(bounds, at, "right")) - 1
                    if at + size <= bounds[text + 1]:
                        for question, start in table[1:, a:b].T:
                            hits[text, int(question)][int(at) - int(start)][reading].update(range(int(start), int(start) + size))
        for (text, question), shifts in hits.items():
            found = [aligned for group in neighbours(shifts) if (aligned := self.alignment(question, [(s, shifts[s]) for s in group], word))]
            if found:
                best = max(found, key=len)
                yield text, question, max(0, min(at - k for k, at in best.items()) - int(bounds[text])), len(best)

    def alignment(self, question: int, shifts: list[tuple[int, tuple]], word: Callable[[int], str]) -> dict[int, int] | None:
        """Where the covered words of a question stand, if they are enough and agree, in the first
        reading in which they do."""
        for used, reading in ((NAMED, PLAIN, EXACT), NAMED), ((NAMED,), NAMED), ((PLAIN,), PLAIN):
            aligned = {k: k + shift for shift, readings in shifts for r in used for k in readings[r]}
            if len(aligned) >= min(COVERED_WORDS, len(self.words[question])) and self.consistent(question, aligned, reading, word):
                return aligned
        return None

    def consistent(self, question: int, aligned: dict[int, int], reading: int, word: Callable[[int], str]) -> bool:
        """Whether each value of the question always stands for one value of the document, and each
        name of the document for one of the question. Different numbers may have become equal."""
        there, back = {}, {}
        for k, at in aligned.items():
            if (code := self.tokens[question][reading, k]) <= NAME_CODE:
                asked, given = self.words[question][k].strip(SIGNS).lower(), word(at).strip(SIGNS).lower()
                if there.setdefault(asked, given) != given or (code == NAME_CODE and back.setdefault(given, asked) != asked):
                    return False
        return True


def neighbours(shifts: Iterable[int]) -> list[list[int]]:
    """Every shift alone, and runs of shifts close to each other: a word put into a copy, or left
    out, moves all that follows."""
    order = sorted(shifts)
    cuts = [i for i in range(1, len(order)) if order[i] - order[i - 1] > MOVED_WORDS]
    runs = [order[a:b] for a, b in zip([0, *cuts], [*cuts, len(order)])]
    return [[s] for s in order] + [run for run in runs if len(run) > 1]


def question_blocks(benchmark: DataFrame, max_chars: int = BENCHMARK_CHARS) -> Iterator[list]:
    """The benchmark's (item_id, text) rows in blocks of about ``max_chars`` characters."""
    rows = benchmark.where("text IS NOT NULL").select("item_id", "text")
    blocks = (rows.agg(F.sum(F.length("text"))).first()[0] or 0) // max_chars + 1
    for k in range(blocks):
        yield rows.where(F.pmod(F.xxhash64("text", "item_id"), F.lit(blocks)) == k).collect()  # bounded by max_chars


def find_leaks(docs: DataFrame, benchmark: DataFrame, max_chars: int = BENCHMARK_CHARS) -> DataFrame:
    """One row per document row and question found in it: doc_id, item_id, first_word (position of
    the question in the document), covered_words, question_words.

    Null and empty texts or questions match nothing. Questions of fewer than ``WINDOW`` words are
    found as copies only, not with other numbers or names. Extra columns are ignored.
    """
    kinds = docs.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, first_word long, covered_words long, question_words long"
    found = None
    for rows in question_blocks(benchmark, max_chars):
        items, texts = pa.array([r[0] for r in rows], pa.int64() if kinds[1] == "bigint" else None), [r[1] for r in rows]

        def run(batches: Iterator[pa.RecordBatch], items=items, texts=texts) -> Iterator[pa.RecordBatch]:
            questions = Questions(texts)
            for batch in batches:
                leaks = [(start + t, *rest) for start, block in text_blocks([t or "" for t in batch.column(1).to_pylist()]) for t, *rest in questions.leaks(block)]
                cols = np.array(leaks, np.int64).reshape(-1, 4).T
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(cols[0])), items.take(pa.array(cols[1])), pa.array(cols[2]), pa.array(cols[3]), pa.array(np.array([len(questions.words[q]) for q in cols[1]], np.int64))],
                    names=["doc_id", "item_id", "first_word", "covered_words", "question_words"])

        part = docs.select("doc_id", "text").mapInArrow(run, schema)
        found = part if found is None else found.union(part)
    return found


def remove_leaked(docs: DataFrame, benchmark: DataFrame, max_chars: int = BENCHMARK_CHARS) -> DataFrame:
    """The rows of ``docs`` in which no benchmark question is found, with all their columns."""
    at = docs.columns.index("text")
    for rows in question_blocks(benchmark, max_chars):
        texts = [r[1] for r in rows]

        def run(batches: Iterator[pa.RecordBatch], texts=texts) -> Iterator[pa.RecordBatch]:
            questions = Questions(texts)
            for batch in batches:
                clean = np.ones(batch.num_rows, bool)
                for start, block in text_blocks([t or "" for t in batch.column(at).to_pylist()]):
                    clean[[start + leak[0] for leak in questions.leaks(block)]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
