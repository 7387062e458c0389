"""Find the minimum-cost edits that make a conversation's roles alternate, using bidirectional Dijkstra.

A lattice node is a pair of the number of rows consumed and a *state*, the role of the last turn emitted. The resulting
role initials must match ``(s?(ua)+)?``: either empty, or an optional system turn followed by user/assistant pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from heapq import heappop, heappush
from typing import NamedTuple

START, SYSTEM, USER, ASSISTANT, END = range(5)
# The role expected next in each state.
EXPECTED_NEXT_ROLE = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLE_NAMES = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}
# Costs to keep (K), relabel (R), delete (D) or insert (I) a row, and the penalty for retaining a truncated row.
COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}
TRUNCATED_COST = 1


class Edit(NamedTuple):
    """A state transition that consumes ``rows`` rows (0 or 1). Equal-cost paths are tie-broken by lowest ``label``."""

    label: str | int
    cost: int
    before: int
    after: int
    rows: int = 1


Layer = Sequence[Edit]
Node = tuple[int, int]

_INSERT_EDITS = [
    Edit("I", COSTS["I"], state, next_role, rows=0)
    for state, next_role in EXPECTED_NEXT_ROLE.items()
]
FINAL_LAYER: Layer = [
    *_INSERT_EDITS,
    Edit("", 0, START, END),
    Edit("", 0, ASSISTANT, END),
]


def build_row_layer(role_initial: str, defect: str | None) -> Layer:
    """Return the insertions allowed before a row and the edits allowed on the row itself."""
    delete_edits = [Edit("D", COSTS["D"], state, state) for state in EXPECTED_NEXT_ROLE]
    if defect in ("blank", "duplicate"):
        return [*_INSERT_EDITS, *delete_edits]
    penalty = TRUNCATED_COST if defect else 0
    matching_steps = [
        step
        for step in (*EXPECTED_NEXT_ROLE.items(), (START, SYSTEM))
        if ROLE_NAMES[step[1]][0] == role_initial
    ]
    keep_edits = [Edit("K", COSTS["K"] + penalty, *step) for step in matching_steps]
    relabel_edits = [
        Edit("R", COSTS["R"] + penalty, *step)
        for step in EXPECTED_NEXT_ROLE.items()
        if step not in matching_steps
    ]
    return [*_INSERT_EDITS, *delete_edits, *keep_edits, *relabel_edits]


def find_shortest_path(
    layers: Sequence[Layer], start_state: int, end_state: int
) -> list[Edit] | None:
    """Return the minimum-cost path through ``layers`` between two states, or None if there is no path.

    Ties go to the lexicographically smallest labels. The two searches continue until the sum of their heap minimums
    exceeds the best cost found. By then every node on every shortest path has been settled by one of them, so all
    equal-cost meeting points are known.
    """
    source = (0, start_state)
    target = (len(layers), end_state)
    forward = _DijkstraSearch(source, partial(_outgoing_edges, layers))
    reverse = _DijkstraSearch(target, partial(_incoming_edges, layers))
    best_cost = math.inf
    while (
        forward.heap
        and reverse.heap
        and forward.heap[0][0] + reverse.heap[0][0] <= best_cost
    ):
        active, opposite = (
            (forward, reverse)
            if forward.settled <= reverse.settled
            else (reverse, forward)
        )
        for node in active.advance():
            best_cost = min(
                best_cost,
                active.distances[node] + opposite.distances.get(node, math.inf),
            )
    if best_cost == math.inf:
        return None

    # Propagate the remaining cost backward from each meeting point along the shortest paths that reach it.
    cost_so_far = forward.distances
    cost_to_go = reverse.distances
    stack = [
        node
        for node, cost in cost_so_far.items()
        if cost + cost_to_go.get(node, math.inf) == best_cost
    ]
    while stack:
        node = stack.pop()
        for edit, predecessor in _incoming_edges(layers, node):
            if (
                cost_so_far.get(predecessor) == cost_so_far[node] - edit.cost
                and cost_to_go.get(predecessor) != best_cost - cost_so_far[predecessor]
            ):
                cost_to_go[predecessor] = best_cost - cost_so_far[predecessor]
                stack.append(predecessor)

    path, node = [], source
    while node != target:
        edges = _outgoing_edges(layers, node)
        edit, node = min(
            edge
            for edge in edges
            if cost_to_go.get(edge[1]) == cost_to_go[node] - edge[0].cost
        )
        path.append(edit)
    return path


class _DijkstraSearch:
    """One direction of a bidirectional Dijkstra search."""

    def __init__(
        self, origin: Node, get_edges: Callable[[Node], Iterator[tuple[Edit, Node]]]
    ):
        self.steps = get_edges
        self.distances = {origin: 0}
        self.heap = [(0, origin)]
        self.settled = 0

    def advance(self) -> Iterator[Node]:
        """Settle the nearest node, relax its edges, and yield the neighbours whose distance improved."""
        distance, node = heappop(self.heap)
        if distance == self.distances[node]:
            self.settled += 1
            for edit, neighbour in self.steps(node):
                if distance + edit.cost < self.distances.get(neighbour, math.inf):
                    self.distances[neighbour] = distance + edit.cost
                    heappush(self.heap, (distance + edit.cost, neighbour))
                    yield neighbour


def _outgoing_edges(layers: Sequence[Layer], node: Node) -> Iterator[tuple[Edit, Node]]:
    row, state = node
    if row < len(layers):
        yield from (
            (edit, (row + edit.rows, edit.after))
            for edit in layers[row]
            if edit.before == state
        )


def _incoming_edges(layers: Sequence[Layer], node: Node) -> Iterator[tuple[Edit, Node]]:
    row, state = node
    for source_row in range(max(row - 1, 0), min(row + 1, len(layers))):
        incoming = (
            edit
            for edit in layers[source_row]
            if edit.after == state and source_row + edit.rows == row
        )
        yield from ((edit, (source_row, edit.before)) for edit in incoming)
