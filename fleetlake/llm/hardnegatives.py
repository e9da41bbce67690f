"""Hard negatives for contrastive training: rows of another label that score nearly as high with an
anchor as its positives do.

Scores are inner products of vectors rounded down to whole numbers, so they are exact. Rows are dealt
to groups of bounded size. Each group builds a cover tree over its vectors, lengthened by one
component that gives all the same norm: then the distance to a centre and the radius around it bound
every score below a node. A search goes down the most promising nodes first, leaves out those that
cannot reach the wanted range of scores, and computes the scores of what remains.

Rows with a null label, a null vector or a null or non-finite component take no part. Vectors of
different lengths never meet. Equal scores are ordered by id. Scores must fit a long. An empty table
gives an empty result; columns other than vec_id, label and embedding are ignored.
"""

from __future__ import annotations

from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.llm.columns import is_finite
from fleetlake.session import materialize

LEAF = 64  # vectors below which a node is not divided further
TREE_ROWS = 2048  # vectors in one tree
BLOCK_ANCHORS = 4096  # anchors that meet a tree at once


class Node:
    def __init__(self, centre: int, radius: float):
        self.centre, self.radius, self.members, self.children = centre, radius, [], []


class CoverTree:
    """Finds the highest inner products within a range, by id where they are equal."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.labels, vectors = ids[order], labels[order], vectors[order]
        exact = vectors.size == 0 or float(np.abs(vectors).max()) ** 2 * vectors.shape[1] < 2**52
        self.vectors = vectors.astype(float if exact else np.int64)
        norms = (vectors.astype(float) ** 2).sum(axis=1)
        self.norm = norms.max()
        self.points = np.column_stack([vectors, np.sqrt(self.norm - norms)])
        self.root = self.build(np.arange(len(ids)), 0)

    def distances(self, rows: np.ndarray, centre: int) -> np.ndarray:
        return np.sqrt(((self.points[rows] - self.points[centre]) ** 2).sum(axis=1))

    def build(self, rows: np.ndarray, centre: int) -> Node:
        """A node covers its rows; its children have half its radius and centres further apart than that."""
        node = Node(centre, self.distances(rows, centre).max())
        if len(rows) <= LEAF or node.radius == 0:
            node.members = rows
            return node
        loose = []
        while len(rows):
            near = self.distances(rows, rows[0]) <= node.radius / 2
            if near.sum() > LEAF:
                node.children.append(self.build(rows[near], rows[0]))
            else:
                loose.append(rows[near])
            rows = rows[~near]
        node.members = np.sort(np.concatenate(loose)) if loose else np.zeros(0, int)
        return node

    def scores(self, query: np.ndarray, node: Node, known: dict) -> tuple[np.ndarray, list]:
        """Scores of a node's own members, and least and greatest possible scores below each child."""
        if id(node) not in known:
            middle = self.vectors[[c.centre for c in node.children]].astype(float) @ query.astype(float)
            both = float(query.astype(float) @ query) + self.norm
            away, radius = np.sqrt(np.maximum(both - 2 * middle, 0)), np.array([c.radius for c in node.children])
            slack = 1 + both * 1e-9  # rounding must not hide a row at the edge
            low, high = (both - (away + radius) ** 2) / 2 - slack, (both - np.maximum(away - radius, 0) ** 2) / 2 + slack
            known[id(node)] = self.vectors[node.members] @ query, list(zip(low, high, node.children))
        return known[id(node)]

    def best(self, query: np.ndarray, wanted: np.ndarray, low: float, high: float, count: int, known: dict) -> list[tuple[int, int]]:
        """The ``count`` highest (score, id) of the wanted rows with low <= score <= high."""
        found: list[tuple[int, int]] = []  # (-score, row), best first
        waiting = [(-np.inf, 0, self.root)]
        while waiting:
            bound, _, node = heappop(waiting)
            if len(found) == count and -bound < -found[-1][0]:
                break
            scores, children = self.scores(query, node, known)
            fit = np.flatnonzero(wanted[node.members] & (scores >= low) & (scores <= high))
            if len(fit) > count:
                fit = fit[scores[fit] >= np.partition(scores[fit], -count)[-count]]
            best = fit[np.argsort(-scores[fit], kind="stable")[:count]]
            found = sorted([*found, *((-int(scores[i]), int(node.members[i])) for i in best)])[:count]
            for least, most, child in children:
                if most >= low and least <= high:
                    heappush(waiting, (-most, child.centre, child))
        return [(-score, int(self.ids[row])) for score, row in found]


def matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    numbers = column.combine_chunks().flatten().to_numpy()
    return numbers.reshape(rows, len(numbers) // rows)


def whole_vectors(rows: DataFrame, scale: int) -> DataFrame:
    """The rows that take part, with components times ``scale``, rounded down."""
    complete = F.col("label").isNotNull() & F.col("embedding").isNotNull() & F.forall("embedding", is_finite)
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return rows.where(complete).select("vec_id", "label", vector.alias("vector"))


def search(anchors: DataFrame, rows: DataFrame, trees: int, blocks: int, find, schema: str) -> DataFrame:
    """Runs ``find(tree, anchor, query vector)`` for every anchor and group of rows.

    The anchors are a chosen query set. They are dealt to blocks as the rows are to trees, so that
    each task holds one tree and one block, whatever the size of the tables."""

    def each(queries: pa.Table, members: pa.Table) -> pa.Table:
        found = []
        if len(queries) and len(members):
            ids, labels = members["vec_id"].to_numpy(), members["label"].to_numpy()
            tree = CoverTree(ids, labels, matrix(members["vector"], len(members)))
            vectors = matrix(queries["vector"], len(queries)).astype(tree.vectors.dtype)
            for anchor, vector in zip(queries.drop_columns("vector").to_pylist(), vectors):
                found += find(tree, anchor, vector)
        return pa.table([pa.array(column, pa.int64()) for column in zip(*found)] if found else [pa.array([], pa.int64())] * len(names), names)

    names = [column.split()[0] for column in schema.split(",")]
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    keys = ["size", "tree", "block"]
    sized = lambda frame: frame.withColumn("size", F.size("vector"))
    queries = sized(anchors).withColumn("block", deal(blocks)).withColumn("tree", every(trees))
    members = sized(rows).withColumn("tree", deal(trees)).withColumn("block", every(blocks))
    return queries.groupBy(keys).cogroup(members.groupBy(keys)).applyInArrow(each, schema)


def mine(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95, scale: int = 256) -> DataFrame:
    """For each anchor and each of its ``positives`` highest-scoring rows of the same label, the
    ``negatives`` highest-scoring rows of other labels between ``least`` and ``most`` percent of the
    positive's score: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    ``rows`` has vec_id (distinct), label and embedding; ``is_anchor`` chooses the anchors."""
    rows = materialize(whole_vectors(rows, scale), "whole-vectors")
    anchors = rows.where(is_anchor)
    trees, blocks = rows.count() // TREE_ROWS + 1, anchors.count() // BLOCK_ANCHORS + 1

    def same_label(tree: CoverTree, anchor: dict, vector: np.ndarray) -> list[tuple]:
        wanted = (tree.labels == anchor["label"]) & (tree.ids != anchor["vec_id"])
        return [(anchor["vec_id"], *hit) for hit in tree.best(vector, wanted, -np.inf, np.inf, positives, {})]

    def other_labels(tree: CoverTree, anchor: dict, vector: np.ndarray) -> list[tuple]:
        wanted, known, found = tree.labels != anchor["label"], {}, []
        for positive in anchor["positives"]:
            score = positive["score"]
            hits = tree.best(vector, wanted, -(-least * score // 100), most * score // 100, negatives, known)
            found += [(anchor["vec_id"], positive["id"], score, *hit) for hit in hits]
        return found

    near = search(anchors, rows, trees, blocks, same_label, "anchor_id long, score long, id long")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    near = near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= positives)
    near = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    with_positives = materialize(anchors.join(near, "vec_id"), "anchors")

    schema = "anchor_id long, positive_id long, positive_score long, negative_score long, negative_id long"
    found = search(with_positives, rows, trees, blocks, other_labels, schema)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
