"""Minimum-cost binary partition of a graph's nodes, computed as a minimum cut using maximum flow."""

from __future__ import annotations

from collections.abc import Iterable, Sequence


def find_source_side(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of a minimum cut. Ties go to the largest source side.

    A positive terminal capacity is an edge from the source to the node, and a negative one is an edge from the
    node to the sink. An edge ``(a, b, capacity)`` gives the cost of separating two nodes. Each phase labels the
    nodes with their distance from the sink and saturates the shortest paths, as in Dinic's algorithm.
    """
    excess = list(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for a, b, capacity in edges:
        residual[a][b] = residual[b][a] = residual[a].get(b, 0) + capacity

    while True:
        level_graph = _build_level_graph(excess, residual)
        sources = [node for node in level_graph if excess[node] > 0]
        if not sources:
            return [node not in level_graph for node in range(len(excess))]
        for source in sources:
            _push_excess(source, excess, residual, level_graph)


def _build_level_graph(
    excess: list[int], residual: list[dict[int, int]]
) -> dict[int, list[int]]:
    """Map each node that can still reach the sink to its neighbours one level closer to the sink."""
    queue = [node for node, amount in enumerate(excess) if amount < 0]
    distance = dict.fromkeys(queue, 0)
    level_graph = {node: [] for node in queue}
    for node in queue:
        for neighbour in residual[node]:
            if not residual[neighbour][node]:
                continue
            if neighbour not in distance:
                distance[neighbour], level_graph[neighbour] = distance[node] + 1, []
                queue.append(neighbour)
            if distance[neighbour] > distance[node]:
                level_graph[neighbour].append(node)
    return level_graph


def _push_excess(
    source: int,
    excess: list[int],
    residual: list[dict[int, int]],
    level_graph: dict[int, list[int]],
) -> None:
    """Push the source's excess through the level graph, pruning saturated edges and dead ends."""
    path = [source]
    while path and excess[source] > 0:
        node = path[-1]
        if excess[node] < 0:
            path_edges = list(zip(path, path[1:]))
            flow = min(
                excess[source], -excess[node], *(residual[a][b] for a, b in path_edges)
            )
            for a, b in path_edges:
                residual[a][b] -= flow
                residual[b][a] += flow
            excess[source] -= flow
            excess[node] += flow
            path = [source]
        elif not level_graph[node]:
            path.pop()
            if path:
                level_graph[path[-1]].pop()
        elif residual[node][level_graph[node][-1]]:
            path.append(level_graph[node][-1])
        else:
            level_graph[node].pop()
