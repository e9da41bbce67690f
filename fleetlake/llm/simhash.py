"""Near-duplicate documents by SimHash.

Fingerprints are compared exactly, tile by tile, with numpy exclusive-or and bit counts. A tile
holds the fingerprints with the same population count in each quarter. Flipping one bit moves
one count by one, so two tiles whose counts differ by more than the radius in total hold no
close pair and never meet. Copies share a fingerprint and count as one row here.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.components import smallest_reachable
from fleetlake.session import materialize

SEED = 42
SHINGLE = 3
RADIUS = 2
QUARTERS = 4
STEP = 100  # above twice any count and radius, so that summed codes of counts never carry
CELL_ROWS = 100_000
BLOCK_SHINGLES = 1 << 16
BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint(text: str | None, words_per_shingle: int = SHINGLE, seed: int = SEED) -> int:
    """The 64-bit SimHash of a whole text; 0 for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: only A-Z and ASCII white space
    if not words:
        return 0
    n, ones = max(1, len(words) - words_per_shingle + 1), np.zeros((8, 8), np.int64)
    for start in range(0, n, BLOCK_SHINGLES):
        end = min(n, start + BLOCK_SHINGLES)
        part = words[start : end + words_per_shingle - 1]
        shingles = map(b" ".join, zip(*(part[k:] for k in range(words_per_shingle)))) if len(words) >= words_per_shingle else [b" ".join(words)]
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, seed) for s in shingles), "<u8", end - start).view(np.uint8).reshape(-1, 8)
        for k in range(8):
            ones[7 - k] += np.bincount(hashes[:, k], minlength=256) @ BITS
    return int.from_bytes(np.packbits((2 * ones > n).ravel()).tobytes(), "big")


def fingerprints(docs: DataFrame, words_per_shingle: int = SHINGLE, seed: int = SEED) -> DataFrame:
    """doc_id and fingerprint (a long) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), words_per_shingle, seed) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def tile_code(fp: Column) -> Column:
    width = 64 // QUARTERS
    return sum((F.bit_count(F.shiftrightunsigned(fp, width * q).bitwiseAND(F.lit((1 << width) - 1))) * F.lit(STEP**q) for q in range(QUARTERS)), F.lit(0).cast("long"))


def later_tiles(radius: int) -> list[int]:
    """Code differences to the tiles within the radius, of each opposite pair one."""
    steps = (sum(d * STEP**q for q, d in enumerate(ds)) for ds in product(range(-radius, radius + 1), repeat=QUARTERS) if sum(map(abs, ds)) <= radius)
    return sorted(s for s in steps if s >= 0)


def close_links(home: np.ndarray, visitors: np.ndarray, radius: int, block: int = 1 << 21) -> np.ndarray:
    """Two rows of linked positions that connect all fingerprints within the radius of each other.

    Columns are numbered homes first, then visitors. Homes near the same visitor are linked to
    the first of them instead of in pairs.
    """
    rows, found = max(1, block // max(1, len(home))), []
    for at in range(0, len(visitors), rows):
        v, h = np.nonzero(np.bitwise_count(visitors[at : at + rows, None] ^ home[None, :]) <= radius)
        if not len(v):
            continue
        new = np.concatenate([[True], v[1:] != v[:-1]])
        first = h[new][np.cumsum(new) - 1]  # the first home of each visitor
        chains = np.unique(first[~new] * len(home) + h[~new])
        found += [np.stack([v[new] + at + len(home), h[new]]), np.stack([chains // len(home), chains % len(home)])]
    return np.unique(np.concatenate(found, axis=1), axis=1) if found else np.zeros((2, 0), np.int64)


def similar_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (a, b) between ids of fingerprints at most ``radius`` bits apart, enough to connect
    every such pair. ``prints`` has one row (fingerprint, id) per distinct fingerprint.

    Each tile is compared with itself and the tiles after it. A crowded tile is split into a grid
    of cells of at most about CELL_ROWS fingerprints a side, which together cover every pair.
    """
    steps = F.array(*map(F.lit, later_tiles(radius)))
    prints = prints.withColumn("tile", tile_code(F.col("fingerprint")))
    sizes = prints.groupBy("tile").count()
    guests = sizes.select(F.explode(F.transform(steps, lambda d: F.col("tile") + d)).alias("tile"), "count").groupBy("tile").agg(F.sum("count").alias("guests"))
    parts = lambda n: F.ceil(F.col(n) / CELL_ROWS)
    # At most (64 / QUARTERS + 1) ** QUARTERS = 83,521 tiles exist, so the grid can be broadcast.
    grid = F.broadcast(sizes.join(guests, "tile").select("tile", parts("count").alias("rows"), parts("guests").alias("columns")))
    own, every = F.xxhash64("fingerprint"), lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    homes = prints.join(grid, "tile").select("tile", F.pmod(own, "rows").alias("row"), every("columns").alias("column"), F.lit(True).alias("home"), "fingerprint", "id")
    visits = prints.withColumn("tile", F.explode(F.transform(steps, lambda d: F.col("tile") + d))).join(grid, "tile")
    visits = visits.select("tile", every("rows").alias("row"), F.pmod(own, "columns").alias("column"), F.lit(False).alias("home"), "fingerprint", "id")

    def compare(cell: pa.Table) -> pa.Table:
        home = cell["home"].to_numpy()
        prints, ids = cell["fingerprint"].to_numpy().view(np.uint64), cell["id"].combine_chunks()
        here, there = np.flatnonzero(home), np.flatnonzero(~home)
        pairs = close_links(prints[here], prints[there], radius)
        order = np.concatenate([here, there])
        return pa.table({"a": ids.take(pa.array(order[pairs[0]])), "b": ids.take(pa.array(order[pairs[1]]))})

    kind = prints.schema["id"].dataType.simpleString()
    return homes.unionByName(visits).groupBy("tile", "row", "column").applyInArrow(compare, f"a {kind}, b {kind}").where("a <> b")


def near_duplicates(docs: DataFrame, words_per_shingle: int = SHINGLE, radius: int = RADIUS, seed: int = SEED) -> DataFrame:
    """Every row's doc_id, fingerprint (long) and component_id: the smallest doc_id reachable
    over fingerprints at most ``radius`` bits apart.

    Null and empty texts have fingerprint 0 and are linked like any other. Rows without a doc_id
    stay in the result but name no component; theirs is null if no row with an id is near.
    """
    prints = materialize(fingerprints(docs, words_per_shingle, seed), "fingerprints")
    distinct = materialize(prints.where("doc_id IS NOT NULL").groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "distinct-fingerprints")
    roots = smallest_reachable(similar_links(distinct, radius))
    named = distinct.join(roots, distinct["id"] == roots["node"], "left").select("fingerprint", F.coalesce("root", "id").alias("component_id"))
    return prints.join(named, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, words_per_shingle: int = SHINGLE, radius: int = RADIUS, seed: int = SEED) -> DataFrame:
    """The row with the smallest doc_id of every group of near duplicates, with all its columns.

    Rows without a doc_id stay only if no row with one is near. Repeated rows stay once.
    """
    groups = near_duplicates(docs, words_per_shingle, radius, seed)
    kept = groups.where("component_id IS NULL OR doc_id = component_id").groupBy(F.col("doc_id").alias("kept_id")).agg(F.count("*").alias("rows"))
    kept = materialize(kept, "kept-documents")
    # Always one shuffle of the texts: the list of kept documents grows with the corpus.
    found = docs.join(kept.hint("merge"), docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")
    repeated = kept.where("rows > 1").drop("rows")
    if repeated.isEmpty():
        return found
    repeated = materialize(repeated, "repeated-documents")
    same = found["doc_id"].eqNullSafe(repeated["kept_id"])
    return found.join(repeated, same, "left_anti").union(found.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"]))
