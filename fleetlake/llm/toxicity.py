"""Toxicity scores from averaged subword embeddings.

A word is the mean of the vectors of its character n-grams, a text the mean of its words, and a
linear softmax on top decides. Vectors and classifier are trained together in numpy, so a
misspelt insult that was never seen shares most n-grams, and most of its score, with the word.
The whole model is linear after averaging, so applying it costs one number per distinct word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.columns import free_name
from fleetlake.llm.samples import sample
from fleetlake.llm.words import WordValues, distinct_words, split_words, text_blocks

BUCKET_BITS = 16
BUCKETS = 1 << BUCKET_BITS
GRAMS = (3, 4, 5)
TRAINING_ROWS = 6_250  # labelled texts the model is made from at most
CALIBRATION = 5  # one in so many of them is kept apart to place the score of 0.5
FALSE_ALARMS = 0.03  # share of clean texts that may score 0.5 or more
SCALE = 200.0  # sharpens the averages, in which a few words of many decide
NEUTRAL_WORDS = 30  # added to each text's word count, so that a few words alone convict nobody
DECAY = 0.02  # shrinks what single texts teach


def subwords(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and word position of every character n-gram of every word, the whole word included.

    Case and the signs around a word do not count."""
    marked = [f"<{w}>" for w in (w.lower().strip("0123456789.,;:!?'\"()[]{}#*$%&|<>_-+/\\") for w in words)]
    codes = np.frombuffer("".join(marked).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    lengths = np.fromiter(map(len, marked), np.int64, len(marked))
    ends = np.cumsum(lengths)
    word = np.repeat(np.arange(len(marked)), lengths)
    steps = (codes + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    grams, owners = [], []
    for n in GRAMS:
        if len(codes) >= n:
            h = np.full(len(codes) - n + 1, n, np.uint64)
            for k in range(n):
                h = (h ^ steps[k : len(codes) - n + 1 + k]) * np.uint64(0x100000001B3)
            keep = word[: len(h)] == word[n - 1 :]
            grams.append(h[keep])
            owners.append(word[: len(h)][keep])
    sums = np.concatenate([[0], np.cumsum(steps * (np.arange(len(codes), dtype=np.uint64) - np.repeat(ends - lengths, lengths).astype(np.uint64) + np.uint64(7)))]).astype(np.uint64)
    grams.append((sums[ends] - sums[ends - lengths]) * np.uint64(0xD6E8FEB86659FD93))
    owners.append(np.arange(len(marked)))
    return (np.concatenate(grams) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), np.concatenate(owners)


@dataclass
class ToxicityModel:
    """A score per n-gram bucket (embedding times classifier) and the classifier's offset."""

    buckets: np.ndarray
    bias: float

    def word_scores(self, words: list[str]) -> np.ndarray:
        grams, owners = subwords(words)
        return np.bincount(owners, self.buckets[grams], len(words)) / np.maximum(np.bincount(owners, minlength=len(words)), 1)

    def scores(self, texts: list[str], values: WordValues) -> np.ndarray:
        distinct, place, bounds = distinct_words(texts)
        sums = np.concatenate([[0.0], np.cumsum(values(distinct.to_pylist())[place])])
        logits = SCALE * (sums[bounds[1:]] - sums[bounds[:-1]]) / (np.diff(bounds) + NEUTRAL_WORDS) + self.bias
        return 1 / (1 + np.exp(-np.clip(logits, -50, 50)))


def fit(texts: list[str], toxic: np.ndarray, size: int = 4, epochs: int = 16, least_steps: int = 400, batch: int = 48, rate: float = 0.2, seed: int = 7) -> ToxicityModel:
    """Train embeddings and softmax jointly on the cross entropy of whole texts.

    Steps are scaled by the gradients seen so far. Few texts are gone over more often, until
    ``least_steps`` batches are done."""
    if not len(texts):
        return ToxicityModel(np.zeros(BUCKETS), 0.0)
    rng, share = np.random.default_rng(seed), (toxic.sum() + 1) / (len(toxic) + 2)
    bias = np.log([1 - share, share])
    bags = []
    for text in texts:  # per text: its buckets and their share in the average
        words, _ = split_words([text])
        if words:
            grams, owners = subwords(words)
            weight = np.bincount(grams, (SCALE / (len(words) + NEUTRAL_WORDS) / np.bincount(owners))[owners])
            found = np.flatnonzero(weight)
            bags.append((found, weight[found].astype(np.float32)))
        else:
            bags.append((np.zeros(1, np.int64), np.zeros(1, np.float32)))
    vectors, layer = rng.normal(0, 0.05, (BUCKETS, size)).astype(np.float32), rng.normal(0, 0.5, (size, 2))
    seen, layer_seen, bias_seen = np.zeros(BUCKETS, np.float32), np.zeros_like(layer), np.zeros(2)
    epochs = max(epochs, -(-least_steps * batch // len(texts)))
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        order = rng.permutation(len(texts))
        for at in range(0, len(order), batch):
            rows = order[at : at + batch]
            ids, weights = (np.concatenate([bags[r][k] for r in rows]) for k in (0, 1))
            lengths = np.array([len(bags[r][0]) for r in rows])
            mean = np.add.reduceat(vectors[ids] * weights[:, None], np.cumsum(lengths) - lengths, axis=0)
            logits = mean @ layer + bias
            p = np.exp(logits - logits.max(axis=1, keepdims=True))
            p /= p.sum(axis=1, keepdims=True)
            p[np.arange(len(rows)), toxic[rows]] -= 1
            p /= len(rows)
            back = np.repeat(p @ layer.T, lengths, axis=0) * weights[:, None]
            change = np.stack([np.bincount(ids, back[:, k], BUCKETS) for k in range(size)], axis=1)
            seen += (change**2).mean(axis=1)  # one per bucket, so that rare n-grams still move
            vectors -= step * (change / (np.sqrt(seen) + 1e-6)[:, None] + DECAY * vectors)
            for value, gradient, sums in ((layer, mean.T @ p, layer_seen), (bias, p.sum(axis=0), bias_seen)):
                sums += gradient**2
                value -= step * gradient / (np.sqrt(sums) + 1e-6)
    difference = layer[:, 1] - layer[:, 0]
    return ToxicityModel(vectors @ difference, float(bias[1] - bias[0]))


def calibrate(model: ToxicityModel, texts: list[str], toxic: np.ndarray, false_alarms: float = FALSE_ALARMS) -> ToxicityModel:
    """The model with its offset moved so that 0.5 is the best cut on texts it was not fitted on: the
    one that tells most toxic from clean texts while flagging at most ``false_alarms`` of the clean.

    Toxic texts are few, so the fitted offset alone would put most of them below 0.5. Without texts
    of both kinds the offset stays."""
    if len(set(toxic.tolist())) < 2:
        return model
    values = WordValues(model.word_scores)
    scores = np.concatenate([model.scores(block, values) for _, block in text_blocks(texts)]).clip(1e-15, 1 - 1e-15)
    order = np.argsort(-scores)
    logits, found = np.log(scores / (1 - scores))[order], toxic[order]
    caught, alarms = np.cumsum(found) / found.sum(), np.cumsum(1 - found) / (1 - found).sum()
    gain = np.where((alarms <= false_alarms) & (logits > np.append(logits[1:], -np.inf)), caught - alarms, -1)
    last = int(gain.argmax())  # the lowest score that still counts as toxic
    if gain[last] <= 0:
        return model
    return replace(model, bias=model.bias - float(logits[last : last + 2].mean()))


def train(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit and calibrate on at most ``max_rows`` rows of ``docs`` that ``labels`` (doc_id, toxic)
    covers. Rows with a null text or label are left out; without rows every score is 0.5."""
    labels = labels.where("toxic IS NOT NULL").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    texts = docs.select("doc_id", "text")
    rows = sample(texts, docs.select("doc_id").join(labels, "doc_id"), max_rows)
    toxic = {r[0]: r[1] for r in sample(labels, docs.select("doc_id").join(labels, "doc_id"), max_rows)}
    rows = [(r.text, toxic[r.doc_id]) for r in rows if r.text is not None and r.doc_id in toxic]
    texts, marks = [r[0] for r in rows], np.array([r[1] for r in rows], np.int64).clip(0, 1)
    apart = np.arange(len(rows)) % CALIBRATION == CALIBRATION - 1
    chosen = lambda mask: ([texts[i] for i in np.flatnonzero(mask)], marks[mask])
    return calibrate(fit(*chosen(~apart)), *chosen(apart))


def score(docs: DataFrame, model: ToxicityModel, name: str = "toxicity") -> DataFrame:
    """``docs`` with a column ``name`` (0 to 1) from the whole text. Null and empty texts get the
    model's offset alone. All columns stay, but for one that already has this name, which is replaced."""
    docs = docs.drop(name)
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = WordValues(model.word_scores)
        for batch in batches:
            texts = [t or "" for t in batch.column(at).to_pylist()]
            found = [model.scores(block, values) for _, block in text_blocks(texts)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(found) if found else np.zeros(0))], names=[*batch.schema.names, name])

    return docs.mapInArrow(run, docs.withColumn(name, F.lit(0.0)).schema)


def remove_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5, max_rows: int = TRAINING_ROWS) -> DataFrame:
    """The rows of ``docs`` scored below ``threshold`` by a model trained on its labelled rows."""
    name = free_name("toxicity", docs.columns)
    return score(docs, train(docs, labels, max_rows), name).where(F.col(name) < threshold).drop(name)
