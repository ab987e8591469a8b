"""Single-machine reference implementations for validating the Spark graph and distance metrics."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable

import numpy as np


def great_circle_km(a: tuple[float, float], b: tuple[float, float]) -> float:
    hav_lat, hav_lon = (
        math.sin(math.radians(end - start) / 2) ** 2 for start, end in zip(a, b)
    )
    haversine = (
        hav_lat + math.cos(math.radians(a[0])) * math.cos(math.radians(b[0])) * hav_lon
    )
    return 2 * 6371 * math.asin(math.sqrt(min(haversine, 1)))


def exact_pagerank(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Compute PageRank scores with a damping factor of 0.85 by solving the linear system."""
    index = {node: position for position, node in enumerate(nodes)}
    n_nodes = len(index)
    adjacency = np.zeros((n_nodes, n_nodes))
    for source, target, weight in edges:
        adjacency[index[target], index[source]] += weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    scores = np.linalg.solve(
        np.eye(n_nodes) - 0.85 * adjacency / adjacency.sum(axis=0),
        np.full(n_nodes, 0.15 / n_nodes),
    )
    return dict(zip(index, scores.tolist()))


def modularity(edges: list[tuple], community: dict) -> float:
    total_weight = sum(weight for *_, weight in edges)
    volumes: Counter = Counter()
    for a, b, weight in edges:
        volumes[community[a]] += weight
        volumes[community[b]] += weight
    internal_weight = sum(
        weight for a, b, weight in edges if community[a] == community[b]
    )
    return internal_weight / total_weight - sum(
        (volume / (2 * total_weight)) ** 2 for volume in volumes.values()
    )


def exact_connected_components(edges: Iterable[tuple]) -> set[frozenset]:
    """Return the connected components of the graph defined by ``edges``."""
    component: dict = {}
    for a, b in edges:
        small, large = sorted(
            (component.setdefault(a, {a}), component.setdefault(b, {b})), key=len
        )
        if small is not large:
            large |= small
            component.update(dict.fromkeys(small, large))
    distinct = {id(nodes): nodes for nodes in component.values()}
    return set(map(frozenset, distinct.values()))
