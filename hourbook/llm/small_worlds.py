"""Hierarchical navigable small-world graphs, searched for many queries at once.

Vectors are in random order, so that the first of them are a sample of all.  Each
upper level links only the first sixteenth of the level below.  A vector is linked to
close ones that came before it, and they to it: the early links are long, the late
ones short.  A search goes down the levels to the right region and keeps a beam of the
best vectors met, whose links it follows until nothing better turns up.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LINKS = 8
MOST_LINKS = 20
LEVEL_RATIO = 16
SMALLEST_LEVEL = 64
PER_STEP = 512
FOLLOWED = 4
# Beam in which a new vector looks for its neighbours.
BUILDING_BEAM = 16


@dataclass
class Graph:
    """Unit vectors and, for each level from the top, the links of its vectors (-1: none)."""

    units: np.ndarray
    levels: list[np.ndarray]


def similar_to(units: np.ndarray, points: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Cosine of each point with its own list of vectors; lowest for missing ones."""
    scores = np.einsum("qd,qkd->qk", points, units[numbers])
    scores[numbers < 0] = -2
    return scores


def beam_search(units: np.ndarray, links: np.ndarray, points: np.ndarray, entries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers and cosines of the best `beam` vectors that each point meets from its entries; -1 fills up."""
    every = np.arange(len(points))[:, None]
    seen = np.zeros((len(points), len(links) + 1), bool)
    numbers = np.full((len(points), max(beam, entries.shape[1])), -1, np.int32)
    numbers[:, : entries.shape[1]] = entries
    seen[every, numbers] = True
    scores = similar_to(units, points, numbers)
    followed = numbers < 0
    active = np.arange(len(points))
    while len(active):
        # Follow the links of the best vectors whose links were not yet followed.
        waiting = np.where(followed[active], -3, scores[active])
        some = np.argpartition(-waiting, min(FOLLOWED, waiting.shape[1] - 1), axis=1)[:, :FOLLOWED]
        rows = active[:, None]
        open_ = ~followed[rows, some]
        followed[rows, some] = True
        found = np.where(open_[..., None], links[numbers[rows, some]], -1).reshape(len(active), -1)
        found = np.where(seen[rows, found], -1, found)
        # The same vector may be linked from several of them.
        found.sort(axis=1)
        found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
        seen[rows, found] = True
        width = int((found >= 0).sum(1).max(initial=0))
        if width:
            found = np.partition(found, found.shape[1] - width, axis=1)[:, found.shape[1] - width :]
            both = np.hstack((scores[active], similar_to(units, points[active], found)))
            best = np.argpartition(-both, numbers.shape[1] - 1, axis=1)[:, : numbers.shape[1]]
            each = np.arange(len(active))[:, None]
            scores[active] = both[each, best]
            followed[active] = np.hstack((followed[active], found < 0))[each, best]
            numbers[active] = np.hstack((numbers[active], found))[each, best]
        active = active[~followed[active].all(1)]
    return numbers, scores


def descend(graph: Graph, points: np.ndarray, beam: int, level: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Search from the top level down to `level` (by default the last), with a narrow beam above it."""
    level = len(graph.levels) - 1 if level is None else level
    entries = np.repeat(np.arange(min(8, len(graph.units)), dtype=np.int32)[None], len(points), 0)
    for links in graph.levels[:level]:
        entries = beam_search(graph.units, links, points, entries, 8)[0]
    return beam_search(graph.units, graph.levels[level], points, entries, beam)


def choose_links(units: np.ndarray, candidates: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Up to LINKS candidates for each row, best first, skipping those closer to one already chosen than to the row."""
    order = np.argsort(-scores, axis=1)
    candidates, scores = np.take_along_axis(candidates, order, 1), np.take_along_axis(scores, order, 1)
    vectors = units[candidates]
    between = np.einsum("qid,qjd->qij", vectors, vectors)
    chosen = np.zeros(candidates.shape, bool)
    for k in range(candidates.shape[1]):
        covered = (chosen[:, :k] & (between[:, k, :k] > scores[:, k, None])).any(1)
        chosen[:, k] = (candidates[:, k] >= 0) & ~covered & (chosen.sum(1) < LINKS)
    return np.where(chosen, candidates, -1)


def add_links(units: np.ndarray, links: np.ndarray, chosen: np.ndarray, own: np.ndarray) -> None:
    """Write the links that new vectors chose, and lead back to them.

    A vector keeps the links that it chose itself (`chosen` counts them), then the closest of those that chose it.
    """
    chosen[own] = (new := links[own] >= 0).sum(1)
    row, place = np.nonzero(new)
    source, target = own[row], links[own][row, place]
    changed = np.unique(target)
    row, place = np.nonzero(links[changed] >= 0)
    a = np.append(changed[row], target)
    b = np.append(links[changed][row, place], source)
    kept = np.append(place < chosen[changed[row]], np.zeros(len(source), bool))
    order = np.lexsort((-np.einsum("kd,kd->k", units[a], units[b]), ~kept, a))
    a, b = a[order], b[order]
    rank = np.arange(len(a)) - np.searchsorted(a, a)
    few = rank < MOST_LINKS
    links[changed] = -1
    links[a[few], rank[few]] = b[few]


def link_level(units: np.ndarray, above: list[np.ndarray]) -> np.ndarray:
    """Links of one level, adding vectors step by step: each finds its neighbours through the graph so far."""
    links, counts = np.full((len(units), MOST_LINKS), -1, np.int32), np.zeros(len(units), np.int64)
    for start in range(0, len(units), PER_STEP):
        own = np.arange(start, min(start + PER_STEP, len(units)))
        # Others of the same step that come before a vector.
        scores = units[own] @ units[own].T
        scores[np.triu_indices(len(own))] = -2
        width = min(16, len(own))
        near = np.argpartition(-scores, width - 1, axis=1)[:, :width]
        scores = np.take_along_axis(scores, near, 1)
        near = np.where(scores > -2, own[near], -1)
        if start:
            usable = [upper for upper in above if len(upper) <= start]
            found = descend(Graph(units[:start], [*usable, links[:start]]), units[own], BUILDING_BEAM)
            near, scores = np.hstack((near, found[0])), np.hstack((scores, found[1]))
        chosen = choose_links(units, near, np.where(near >= 0, scores, -2))
        chosen = -np.sort(-chosen, axis=1)[:, :LINKS]
        links[own, : chosen.shape[1]] = chosen
        add_links(units, links, counts, own)
    return links


def build_graph(units: np.ndarray) -> Graph:
    sizes = [len(units)]
    while sizes[-1] > SMALLEST_LEVEL * LEVEL_RATIO:
        sizes.append(sizes[-1] // LEVEL_RATIO)
    levels: list[np.ndarray] = []
    for size in reversed(sizes):
        levels.append(link_level(units[:size], levels))
    return Graph(units, levels)
