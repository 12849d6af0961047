"""Python reference implementation of connected components."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Hashable, Iterable


def find_component_roots[Node: Hashable](
    edges: Iterable[tuple[Node, Node]],
) -> dict[Node, Node]:
    neighbours, roots = defaultdict(set), {}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack += neighbours[node]
    return roots
