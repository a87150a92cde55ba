"""A hierarchical navigable small-world graph over unit vectors, built and searched in numpy.

Vectors stand in random order, and layer k consists of the first n / FAN_OUT^k
of them, so each layer is a prefix of the one below. Vectors are inserted and
looked up many at a time: every step of a search advances all queries at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: How many times smaller each layer is than the one below.
FAN_OUT = 16
#: Neighbours that a vector keeps, and that it is given when it is inserted.
WIDTH, GIVEN = 24, 12
#: Width of the beam that looks for a new vector's neighbours.
BUILD_BEAM = 32
#: Nodes of a beam whose neighbours are looked at in one step.
_EXPANDED = 4
#: Vectors inserted at a time, and marks of visited nodes held at a time (one byte each).
_BATCH, _MARKS = 1024, 1 << 25
#: Planted near copies that a graph's beam is audited with, and the share of them that it must find.
AUDITED, LEAST_RECALL = 256, 0.99


def _best(ids: np.ndarray, sims: np.ndarray, count: int, *more: np.ndarray) -> list[np.ndarray]:
    """The ``count`` most similar entries of each row, in any order."""
    if ids.shape[1] <= count:
        return [ids, sims, *more]
    at = np.argpartition(-sims, count - 1, axis=1)[:, :count]
    return [np.take_along_axis(x, at, axis=1) for x in (ids, sims, *more)]


def search_layer(vectors: np.ndarray, layer: np.ndarray, queries: np.ndarray, entries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """(ids, similarities) of up to ``beam`` near vectors a query, -1 where there are fewer; ``entries`` has where each query starts."""
    found = [np.full((len(queries), beam), -1, dtype=np.int32), np.full((len(queries), beam), -np.inf, dtype=np.float32)]
    block = max(1, _MARKS // max(1, len(layer)))
    for first in range(0, len(queries), block):
        own = slice(first, first + block)
        for all_rows, part in zip(found, _search_block(vectors, layer, queries[own], entries[own], beam)):
            all_rows[own, : part.shape[1]] = part
    return found[0], found[1]


def _search_block(vectors: np.ndarray, layer: np.ndarray, queries: np.ndarray, entries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    seen = np.zeros((len(queries), len(layer)), dtype=bool)

    def looked_up(rows: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids and similarities of the nodes that a row's query meets for the first time."""
        fresh = np.zeros(nodes.shape, dtype=bool)
        for k in range(nodes.shape[1]):
            column = nodes[:, k]
            fresh[:, k] = (column >= 0) & ~seen[rows, column]
            at = np.flatnonzero(fresh[:, k])
            seen[rows[at], column[at]] = True
        sims = np.full(nodes.shape, -np.inf, dtype=np.float32)
        row, _ = np.nonzero(fresh)
        sims[fresh] = np.einsum("ij,ij->i", vectors[nodes[fresh]], queries[rows[row]])
        return np.where(fresh, nodes, -1), sims

    ids, sims = _best(*looked_up(np.arange(len(queries)), entries), beam)
    done = np.zeros(ids.shape, dtype=bool)
    result = [np.full((len(queries), beam), -1, dtype=np.int32), np.full((len(queries), beam), -np.inf, dtype=np.float32)]
    live = np.arange(len(queries))
    while len(live):
        waiting = np.where(done, -np.inf, sims)
        going = waiting.max(axis=1) > -np.inf
        ended = np.flatnonzero(~going)
        if len(ended):
            result[0][live[ended], : ids.shape[1]], result[1][live[ended], : ids.shape[1]] = ids[ended], sims[ended]
            live, ids, sims, done, waiting = (x[going] for x in (live, ids, sims, done, waiting))
            if not len(live):
                break
        count = min(_EXPANDED, ids.shape[1])
        chosen = np.argpartition(-waiting, count - 1, axis=1)[:, :count]
        usable = np.take_along_axis(waiting, chosen, axis=1) > -np.inf
        np.put_along_axis(done, chosen, True, axis=1)
        nodes = np.take_along_axis(ids, chosen, axis=1)
        near = np.where(usable[:, :, None], layer[nodes], -1).reshape(len(live), -1)
        new_ids, new_sims = looked_up(live, near)
        merged = np.concatenate([ids, new_ids], axis=1), np.concatenate([sims, new_sims], axis=1)
        ids, sims, done = _best(*merged, beam, np.concatenate([done, np.zeros(new_ids.shape, dtype=bool)], axis=1))
        done |= ids < 0
    return result[0], result[1]


def _diverse(vectors: np.ndarray, ids: np.ndarray, sims: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` neighbours a row: first those nearer to the row's vector than to any neighbour before them, then the nearest others.

    Links to different sides keep groups of near copies reachable from outside.
    """
    order = np.argsort(-sims, axis=1)
    ids, sims = np.take_along_axis(ids, order, axis=1), np.take_along_axis(sims, order, axis=1)
    around = vectors[np.maximum(ids, 0)]
    between = around @ around.transpose(0, 2, 1)
    valid = sims > -np.inf
    chosen = np.zeros(ids.shape, dtype=bool)
    for k in range(ids.shape[1]):
        nearer = (chosen[:, :k] & (between[:, k, :k] >= sims[:, k, None])).any(axis=1)
        chosen[:, k] = valid[:, k] & ~nearer
    first = np.argsort(np.where(valid, ~chosen, 2), axis=1, kind="stable")[:, :count]
    kept = np.take_along_axis(np.where(valid, ids, -1), first, axis=1)
    return np.pad(kept, ((0, 0), (0, count - kept.shape[1])), constant_values=-1)


def _link(vectors: np.ndarray, layer: np.ndarray, new: np.ndarray, ids: np.ndarray, sims: np.ndarray) -> None:
    """Give the ``new`` nodes neighbours among their candidates, and link these back."""
    layer[new, :GIVEN] = _diverse(vectors, ids, sims, GIVEN)
    row, column = np.nonzero(layer[new, :GIVEN] >= 0)
    source, target = new[row], layer[new[row], column]
    strength = np.einsum("ij,ij->i", vectors[source], vectors[target])
    order = np.lexsort((-strength, target))
    source, target, strength = source[order], target[order], strength[order]
    nodes, first, counts = np.unique(target, return_index=True, return_counts=True)
    place = np.arange(len(target)) - np.repeat(first, counts)
    taken = place < WIDTH
    row = np.repeat(np.arange(len(nodes)), counts)[taken]
    for begin in range(0, len(nodes), _BATCH):
        own = nodes[begin : begin + _BATCH]
        candidates = np.full((len(own), 2 * WIDTH), -1, dtype=np.int32)
        candidates[:, :WIDTH] = layer[own]
        mine = (row >= begin) & (row < begin + _BATCH)
        back = source[taken][mine]
        known = (candidates[row[mine] - begin, :WIDTH] == back[:, None]).any(axis=1)
        candidates[row[mine] - begin, WIDTH + place[taken][mine]] = np.where(known, -1, back)
        near = np.einsum("ijk,ik->ij", vectors[np.maximum(candidates, 0)], vectors[own])
        layer[own] = _diverse(vectors, candidates, np.where(candidates < 0, -np.inf, near).astype(np.float32), WIDTH)


@dataclass
class Graph:
    """Unit vectors (float32), the neighbours in each layer from the bottom up, and the beam that the audit settled on."""

    vectors: np.ndarray
    layers: list[np.ndarray]
    beam: int = BUILD_BEAM

    def entries(self, queries: np.ndarray, layer: int) -> np.ndarray:
        """Where to start in ``layer``: what the layers above lead to."""
        start = np.zeros((len(queries), 1), dtype=np.int32)
        for above in reversed(self.layers[layer + 1 :]):
            start = search_layer(self.vectors, above, queries, start, _EXPANDED * 2)[0]
        return start

    def search(self, queries: np.ndarray, beam: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """(ids, similarities) of near vectors for each unit vector in ``queries``."""
        return search_layer(self.vectors, self.layers[0], queries, self.entries(queries, 0), beam or self.beam)


def build(vectors: np.ndarray, least: float) -> Graph:
    """Build the graph, and widen its beam until it finds vectors of similarity ``least`` reliably.

    The audit plants copies at exactly that similarity beside vectors drawn from
    the graph and looks for their originals, so it says something even where the
    data hold no near copies. At the widest, the beam holds the whole graph.
    """
    sizes = [len(vectors)]
    while sizes[-1] > FAN_OUT:
        sizes.append(-(-sizes[-1] // FAN_OUT))
    graph = Graph(vectors, [np.full((n, WIDTH), -1, dtype=np.int32) for n in sizes])
    for k in reversed(range(len(sizes))):
        layer, done = graph.layers[k], 0
        while done < len(layer):
            new = np.arange(done, min(len(layer), done + max(FAN_OUT, min(_BATCH, done))))
            own = vectors[new] @ vectors[new].T
            np.fill_diagonal(own, -np.inf)
            ids, sims = _best(np.broadcast_to(new.astype(np.int32), own.shape), own, BUILD_BEAM)
            if done:
                known = search_layer(vectors, layer, vectors[new], np.minimum(graph.entries(vectors[new], k), done - 1), BUILD_BEAM)
                ids, sims = np.concatenate([ids, known[0]], axis=1), np.concatenate([sims, known[1]], axis=1)
            _link(vectors, layer, new, ids, np.where(ids < 0, -np.inf, sims))
            done = new[-1] + 1
    random = np.random.default_rng(len(vectors))
    originals = random.integers(0, len(vectors), AUDITED)
    noise = random.standard_normal((AUDITED, vectors.shape[1])).astype(np.float32)
    noise -= np.einsum("ij,ij->i", noise, vectors[originals])[:, None] * vectors[originals]
    noise /= np.maximum(np.linalg.norm(noise, axis=1, keepdims=True), 1e-30)
    planted = (least * vectors[originals] + np.sqrt(1 - least**2) * noise).astype(np.float32)
    reach = np.einsum("ij,ij->i", planted, vectors[originals]) - 1e-6
    while graph.beam < len(vectors) and np.mean(graph.search(planted)[1].max(axis=1) >= reach) < LEAST_RECALL:
        graph.beam *= 2
    return graph
