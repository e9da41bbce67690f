"""Pandas-side helpers for groups of grid cells: connected sets and paths through them.

They run inside ``applyInPandas`` on one line's cells. The module is registered with
cloudpickle to travel by value, so executors need no installed copy of the package.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle

NEIGHBOURS = [(dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)]


def component_labels(xs, ys) -> list[tuple[int, int]]:
    """Union-find over 8-neighbour adjacency; each cell's label is the smallest
    (cell_x, cell_y) of its connected set."""
    cells = list(zip((int(x) for x in xs), (int(y) for y in ys)))
    index = {c: i for i, c in enumerate(cells)}
    parent = list(range(len(cells)))

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for i, (cx, cy) in enumerate(cells):
        for dx, dy in NEIGHBOURS:
            j = index.get((cx + dx, cy + dy))
            if j is not None:
                a, b = find(i), find(j)
                if a != b:
                    # keep the smaller cell as the root, so the root is the set's minimum
                    if cells[a] < cells[b]:
                        parent[b] = a
                    else:
                        parent[a] = b
    return [cells[find(i)] for i in range(len(cells))]


def label_corridors(pdf: pd.DataFrame) -> pd.DataFrame:
    labels = component_labels(pdf.cell_x, pdf.cell_y)
    return pd.DataFrame(
        {
            "linha": pdf.linha.values,
            "cell_x": pdf.cell_x.astype("int64").values,
            "cell_y": pdf.cell_y.astype("int64").values,
            "reports": pdf.reports.astype("int64").values,
            "component_x": [c[0] for c in labels],
            "component_y": [c[1] for c in labels],
        }
    )


def search(cells: set[tuple[int, int]], start: tuple[int, int]) -> dict:
    """Every cell that can be reached from ``start`` with the cell before it, nearest first."""
    before = {start: None}
    queue = [start]
    for x, y in queue:
        for dx, dy in NEIGHBOURS:
            c = (x + dx, y + dy)
            if c in cells and c not in before:
                before[c] = (x, y)
                queue.append(c)
    return before


def covering_paths(cells: set[tuple[int, int]]) -> list[list[tuple[int, int]]]:
    """Paths that together visit every cell of a connected set, the longest way across first.

    Each later path runs through cells that are still unvisited and begins and ends, where it
    can, at a visited neighbour: side branches join the main path and loops close.
    """
    paths, visited, ends, waiting = [], set(), set(), [set(cells)]
    while waiting:
        left = waiting.pop(0)
        before = search(left, list(search(left, min(left)))[-1])
        path = [list(before)[-1]]
        while before[path[-1]] is not None:
            path.append(before[path[-1]])
        if path[0] > path[-1]:
            path.reverse()

        def visited_neighbour(cell: tuple[int, int], other: list) -> list[tuple[int, int]]:
            near = {(cell[0] + dx, cell[1] + dy) for dx, dy in NEIGHBOURS} & visited - set(other)
            return sorted(near, key=lambda c: (c not in ends, c))[:1]  # open ends first

        first = visited_neighbour(path[0], [])
        last = visited_neighbour(path[-1], first)
        paths.append([*first, *path, *last])
        visited |= set(path)
        ends = (ends | {path[0], path[-1]}) - {*first, *last}
        left -= set(path)
        while left:
            part = set(search(left, min(left)))
            waiting.append(part)
            left -= part
    return paths


def route_paths(pdf: pd.DataFrame) -> pd.DataFrame:
    """The cells of one line, each corridor's in the order of its covering paths."""
    cells = list(zip(pdf.cell_x.tolist(), pdf.cell_y.tolist()))
    at, corridors = {c: i for i, c in enumerate(cells)}, {}
    for cell, label in zip(cells, component_labels(pdf.cell_x, pdf.cell_y)):
        corridors.setdefault(label, set()).add(cell)
    steps = [
        (at[c], *label, part, seq)
        for label, corridor in corridors.items()
        for part, path in enumerate(covering_paths(corridor))
        for seq, c in enumerate(path)
    ]
    rows, *columns = zip(*steps)
    return pdf.iloc[list(rows)].assign(**dict(zip(("component_x", "component_y", "part", "seq"), columns)))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
