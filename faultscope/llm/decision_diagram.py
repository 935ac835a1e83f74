"""Ordered decision diagrams whose nodes are weighted with counts.

Each level branches on whether one filter fails. Identical sub-diagrams are deduplicated, and each
node stores the sum of the counts below it. Two adjacent levels can be swapped without affecting the
others (Rudell, 1993), so a single diagram can evaluate every permutation of its filters.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from operator import add
from typing import NamedTuple

Weight = tuple[int, ...]
Path = list[tuple[int, Weight, Weight]]


class DiagramNode(NamedTuple):
    """The summed counts of all masks below a node, and its two children's indices in the next level."""

    weight: Weight
    passed: int | None = None
    failed: int | None = None


class DecisionDiagram:
    """Decision diagram over the counts of one or more failure bitmasks, where bit i is filter i.

    ``order`` lists the filters from the root down, and ``levels`` ends with the terminal nodes. A
    level has at most one node per observed mask, plus one shared by all unobserved masks.
    """

    def __init__(self, weights: Mapping[int, Sequence[int]], n_filters: int) -> None:
        self.order = list(range(n_filters))
        self.levels: list[list[DiagramNode]] = [[] for _ in range(n_filters + 1)]
        empty_node = DiagramNode((0,) * len(next(iter(weights.values()))))
        nodes = {mask: DiagramNode(tuple(weight)) for mask, weight in weights.items()}
        for level in reversed(range(n_filters)):
            # Store the empty node first so that unobserved masks default to index 0.
            bit = 2**level
            default_nodes = [empty_node] if len(nodes) < 2 * bit else []
            indices = self._store(level + 1, [*default_nodes, *nodes.values()])[
                len(default_nodes) :
            ]
            child_indices = defaultdict(int, zip(nodes, indices, strict=True))
            paths = {mask % bit for mask in nodes}
            nodes = {
                path: self._branch(
                    level, child_indices[path], child_indices[path + bit]
                )
                for path in paths
            }
            empty_node = self._branch(level, 0, 0)
        self._store(0, [nodes[0]])

    def swap(self, level: int) -> None:
        """Swap ``level`` with the next level, preserving its nodes' indices, weights and semantics."""
        upper, lower = self.levels[level : level + 2]
        new_lower = []
        for node in upper:
            passed = lower[node.passed]
            failed = lower[node.failed]
            new_lower.append(self._branch(level + 1, passed.passed, failed.passed))
            new_lower.append(self._branch(level + 1, passed.failed, failed.failed))
        indices = iter(self._store(level + 1, new_lower))
        self.levels[level] = [
            DiagramNode(node.weight, next(indices), next(indices)) for node in upper
        ]
        self.order[level : level + 2] = self.order[level + 1], self.order[level]

    def reorder(self, order: Sequence[int]) -> None:
        """Reorder the filters with the fewest adjacent swaps, moving each up to its target level."""
        for target_level, filter_idx in enumerate(order):
            for level in reversed(range(target_level, self.order.index(filter_idx))):
                self.swap(level)

    def all_pass_path(self) -> Iterator[tuple[int, Weight, Weight]]:
        """Yield each filter in order, with the counts it keeps and removes after earlier filters."""
        node = self.levels[0][0]
        for filter_idx, next_level in zip(self.order, self.levels[1:], strict=True):
            yield filter_idx, next_level[node.passed].weight, next_level[
                node.failed
            ].weight
            node = next_level[node.passed]

    def paths_of(self, orders: Iterable[Sequence[int]]) -> Iterator[Path]:
        """Yield the all-pass path for each of the given filter orders."""
        for order in orders:
            self.reorder(order)
            yield list(self.all_pass_path())

    def paths_of_all_orders(self) -> Iterator[Path]:
        """Yield the all-pass path for every filter permutation, using one adjacent swap per step."""
        yield list(self.all_pass_path())
        for level in iter_adjacent_swaps(len(self.order)):
            self.swap(level)
            yield list(self.all_pass_path())

    def _branch(self, level: int, passed: int, failed: int) -> DiagramNode:
        next_level = self.levels[level + 1]
        return DiagramNode(
            tuple(map(add, next_level[passed].weight, next_level[failed].weight)),
            passed,
            failed,
        )

    def _store(self, level: int, nodes: list[DiagramNode]) -> list[int]:
        """Store the deduplicated ``nodes`` at ``level`` and return each input node's index there."""
        index_by_node: dict[DiagramNode, int] = {}
        indices = [index_by_node.setdefault(node, len(index_by_node)) for node in nodes]
        self.levels[level] = list(index_by_node)
        return indices


def iter_adjacent_swaps(n_items: int) -> Iterator[int]:
    """Yield the positions of adjacent swaps that visit every permutation of ``n_items`` items once.

    Uses the Steinhaus-Johnson-Trotter algorithm: the last item sweeps back and forth, and after each
    sweep the remaining items advance to their next permutation.
    """
    if n_items < 2:
        return
    sweep = range(n_items - 2, -1, -1)
    yield from sweep
    for i, position in enumerate(iter_adjacent_swaps(n_items - 1)):
        yield position + (i % 2 == 0)
        sweep = sweep[::-1]
        yield from sweep
