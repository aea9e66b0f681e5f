"""Single-machine reference implementations for validating the distributed graph algorithms."""

from __future__ import annotations

import heapq
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping

import numpy as np

Weights = Mapping[tuple, float]


def find_connected_components(edges: Iterable[tuple]) -> list[set]:
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    components = []
    while neighbours:
        component = set()
        frontier = {next(iter(neighbours))}
        while frontier:
            component |= frontier
            frontier = set().union(*map(neighbours.pop, frontier)) - component
        components.append(component)
    return components


def exact_pagerank(weights: Weights, damping: float = 0.85) -> dict:
    nodes = sorted({node for edge in weights for node in edge})
    index = {node: i for i, node in enumerate(nodes)}
    num_nodes = len(nodes)
    transitions = np.zeros((num_nodes, num_nodes))
    for (a, b), weight in weights.items():
        transitions[index[b], index[a]] = weight
    transitions[:, transitions.sum(axis=0) == 0] = 1
    transitions /= transitions.sum(axis=0)
    teleport = np.full(num_nodes, 1 - damping) / num_nodes
    return dict(
        zip(nodes, np.linalg.solve(np.eye(num_nodes) - damping * transitions, teleport))
    )


def dijkstra(weights: Weights, source) -> dict:
    """Return each reachable node's minimum path cost and the fewest hops at that cost."""
    out_edges = defaultdict(list)
    for (a, b), weight in weights.items():
        out_edges[a].append((b, weight))
    distances, queue = {}, [(0, 0, source)]
    while queue:
        cost, hops, node = heapq.heappop(queue)
        if node not in distances:
            distances[node] = cost, hops
            for neighbour, weight in out_edges[node]:
                heapq.heappush(queue, (cost + weight, hops + 1, neighbour))
    return distances


def modularity(weights: Weights, community: Mapping) -> float:
    total_weight = sum(weights.values())
    internal_fraction = 0.0
    degrees = Counter()
    for (a, b), weight in weights.items():
        internal_fraction += weight / total_weight * (community[a] == community[b])
        degrees[community[a]] += weight / total_weight / 2
        degrees[community[b]] += weight / total_weight / 2
    return internal_fraction - sum(fraction**2 for fraction in degrees.values())


def louvain(weights: Weights) -> dict:
    """Assign each node to a community using the sequential Louvain method."""
    adjacency = defaultdict(Counter)
    degree = Counter()
    for edge, weight in weights.items():
        for a, b in (edge, edge[::-1]):
            adjacency[a][b] += weight * (a != b)
            degree[a] += weight
    community = {node: node for node in adjacency}
    volume = degree.copy()
    total = degree.total()
    moved = True
    while moved:
        moved = False
        for node in adjacency:
            previous_community = community[node]
            volume[previous_community] -= degree[node]
            link_weights = Counter({previous_community: 1e-9})
            for neighbour, weight in adjacency[node].items():
                link_weights[community[neighbour]] += weight
            community[node] = max(
                link_weights,
                key=lambda c: link_weights[c] - degree[node] * volume[c] / total,
            )
            volume[community[node]] += degree[node]
            moved |= community[node] != previous_community
    if len(set(community.values())) == len(community):
        return community
    aggregated_weights = Counter()
    for (a, b), weight in weights.items():
        aggregated_weights[community[a], community[b]] += weight
    parent_community = louvain(aggregated_weights)
    return {node: parent_community[label] for node, label in community.items()}
