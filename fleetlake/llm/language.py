"""Language of whole texts by a small convolutional network over bytes.

Filters of several widths slide over the UTF-8 bytes of fixed-length windows; the strongest
response of each filter in a window feeds a softmax. The network is trained in numpy and
applied to batches of windows that together cover the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from fleetlake.llm.samples import sample_by_label

WIDTHS = (3, 4, 5)
FILTERS = 12  # per width
EMBEDDING = 6
WINDOW = 256  # bytes
BATCH = 1024  # windows at once
TRAINING_ROWS = 4_000  # labelled texts the network is fitted on at most
TRAINING_WINDOWS = 4  # per training text, evenly spread over it
LETTER = regex.compile(r"\p{L}")


def byte_windows(texts: list[str | None], most: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Zero-padded windows, the text each belongs to, and how many bytes of it are text.

    With ``most``, only that many windows of a text, spread evenly (for training)."""
    raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    counts = np.array([max(1, -(-len(r) // WINDOW)) for r in raw], np.int64)
    data = np.frombuffer(b"".join(r.ljust(n * WINDOW, b"\0") for r, n in zip(raw, counts)), np.uint8).reshape(-1, WINDOW)
    owner = np.repeat(np.arange(len(raw)), counts)
    if most:
        place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        keep = (place * most // counts[owner]) != ((place - 1) * most // counts[owner])
        data, owner = data[keep], owner[keep]
    return data, owner, (data > 0).sum(axis=1)


@dataclass
class ByteNetwork:
    labels: list[str]
    seed: int = 3
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    def __post_init__(self) -> None:
        rng = np.random.default_rng(self.seed)
        draw = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32)
        self.weights = {"bytes": rng.normal(0, 0.5, (256, EMBEDDING)).astype(np.float32), "filters": draw(max(WIDTHS) * EMBEDDING, FILTERS * len(WIDTHS)),
                        "offsets": np.zeros(FILTERS * len(WIDTHS), np.float32), "layer": draw(FILTERS * len(WIDTHS), len(self.labels)), "bias": np.zeros(len(self.labels), np.float32)}
        # One matrix holds all widths: a narrow filter has zeros where it ends.
        self.mask = np.concatenate([np.repeat(np.arange(max(WIDTHS)) < w, EMBEDDING)[:, None].repeat(FILTERS, 1) for w in WIDTHS], axis=1).astype(np.float32)

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        vectors = self.weights["bytes"][windows]
        vectors[windows == 0] = 0
        span = WINDOW - max(WIDTHS) + 1
        patches = np.lib.stride_tricks.as_strided(vectors, (len(windows), span, max(WIDTHS) * EMBEDDING), vectors.strides)
        response = patches.reshape(-1, patches.shape[2]) @ (self.weights["filters"] * self.mask)
        response = response.reshape(len(windows), span, -1)
        return patches, response.max(axis=1), response

    def shares(self, pooled: np.ndarray) -> np.ndarray:
        logits = np.maximum(pooled + self.weights["offsets"], 0) @ self.weights["layer"] + self.weights["bias"]
        p = np.exp(logits - logits.max(axis=1, keepdims=True))
        return p / p.sum(axis=1, keepdims=True)

    def train(self, windows: np.ndarray, target: np.ndarray, epochs: int = 6, batch: int = 64, rate: float = 0.005, least_steps: int = 600) -> None:
        """Adam on the cross entropy of single windows."""
        rng = np.random.default_rng(self.seed)
        w, first, second, step = self.weights, {}, {}, 0
        epochs = max(epochs, -(-least_steps * batch // max(1, len(windows))))
        for _ in range(epochs if len(windows) else 0):
            order = rng.permutation(len(windows))
            for at in range(0, len(order), batch):
                rows = order[at : at + batch]
                patches, pooled, response = self.pooled(windows[rows])
                p = self.shares(pooled)
                p[np.arange(len(rows)), target[rows]] -= 1
                p /= len(rows)
                active = np.maximum(pooled + w["offsets"], 0)
                back = (p @ w["layer"].T) * (active > 0)
                where = response.argmax(axis=1)  # the patch that each filter answered to
                chosen = patches[np.arange(len(rows))[:, None], where]
                grads = {"layer": active.T @ p, "bias": p.sum(axis=0), "offsets": back.sum(axis=0), "filters": np.einsum("bfe,bf->ef", chosen, back) * self.mask}
                to_bytes = (back[:, :, None] * (w["filters"] * self.mask).T[None]).reshape(-1, EMBEDDING)
                read = windows[rows][np.arange(len(rows))[:, None, None], where[:, :, None] + np.arange(max(WIDTHS))].ravel()
                grads["bytes"] = np.stack([np.bincount(read, to_bytes[:, k], 256) for k in range(EMBEDDING)], axis=1)
                step += 1
                for name, g in grads.items():
                    first[name] = 0.9 * first.get(name, 0) + 0.1 * g
                    second[name] = 0.999 * second.get(name, 0) + 0.001 * g * g
                    w[name] -= (rate * (first[name] / (1 - 0.9**step)) / (np.sqrt(second[name] / (1 - 0.999**step)) + 1e-8)).astype(np.float32)

    def predict(self, texts: list[str | None]) -> np.ndarray:
        """Per text, the share of each language: the mean over its windows, weighted by their bytes."""
        total = np.zeros((len(texts), len(self.labels)))
        windows, owner, sizes = byte_windows(texts)
        for at in range(0, len(windows), BATCH):
            part = slice(at, at + BATCH)
            np.add.at(total, owner[part], self.shares(self.pooled(windows[part])[1]) * np.maximum(sizes[part], 1)[:, None])
        return total / total.sum(axis=1, keepdims=True)


def train(docs: DataFrame, max_rows: int = TRAINING_ROWS, max_windows: int | None = TRAINING_WINDOWS) -> ByteNetwork:
    """Fit on at most ``max_rows`` rows of ``docs``, rare languages first served, and ``max_windows``
    windows of each (None: all). Rows with a null text or lang are left out."""
    known = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", "lang")
    rows = sample_by_label(known, "lang", max_rows)
    network = ByteNetwork(sorted({r.lang for r in rows}))
    windows, owner, _ = byte_windows([r.text for r in rows], max_windows)
    network.train(windows, np.array([network.labels.index(r.lang) for r in rows], np.int64)[owner])
    return network


def identify(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """doc_id, lang_pred and score (the predicted language's share) of every row.

    'und' with score 0 where the text is null or has no letter, or the network knows no language.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = [], []
            texts = batch.column(1).to_pylist()
            for at in range(0, len(texts), 500):
                part = texts[at : at + 500]
                shares = network.predict(part) if network.labels else np.zeros((len(part), 1))
                known = [bool(network.labels and t and LETTER.search(t)) for t in part]
                names += [network.labels[k] if ok else "und" for k, ok in zip(shares.argmax(axis=1), known)]
                scores += [float(s) if ok else 0.0 for s, ok in zip(shares.max(axis=1), known)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")
