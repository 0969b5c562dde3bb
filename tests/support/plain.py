"""Pure-Python reference implementations of the graph algorithms."""

from __future__ import annotations

from collections import Counter, defaultdict


def components(edges) -> dict:
    """Map each node to the smallest node ID in its connected component."""
    component_by_node = {node: {node} for edge in edges for node in edge}
    for left, right in edges:
        if component_by_node[left] is not component_by_node[right]:
            merged = component_by_node[left] | component_by_node[right]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}


def nearest(edges, sources) -> dict:
    """Map each reachable node to (hops, nearest source) by multi-source BFS. Ties go to the smallest source ID."""
    successors = defaultdict(set)
    for src, dst in edges:
        successors[src].add(dst)
    labels, frontier = {}, {source: (0, source) for source in sources}
    while frontier:
        labels.update(frontier)
        candidates = [
            ((hops + 1, source), dst)
            for node, (hops, source) in frontier.items()
            for dst in successors[node]
        ]
        frontier = {
            node: label
            for label, node in sorted(candidates, reverse=True)
            if node not in labels
        }
    return labels


def page_rank(edge_weights, iterations) -> dict:
    """Compute weighted PageRank scores with a damping factor of 0.85."""
    nodes = {node for edge in edge_weights for node in edge}
    out_weights = Counter()
    for (src, _), weight in edge_weights.items():
        out_weights[src] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(
            score for node, score in scores.items() if not out_weights[node]
        )
        contributions = Counter()
        for (src, dst), weight in edge_weights.items():
            contributions[dst] += scores[src] * weight / out_weights[src]
        scores = {
            node: 0.15 / len(nodes)
            + 0.85 * (contributions[node] + dangling_mass / len(nodes))
            for node in nodes
        }
    return scores
