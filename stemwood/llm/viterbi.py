"""Online Viterbi decoding that emits decisions as soon as all survivor paths agree on them.

The survivors' backpointers form a reference-counted tree, where both children and survivors count
as references. Unreferenced nodes are removed. When the root has a single reference, every survivor
descends from that child, so its label is final. Only undecided labels are held in memory.

Ties are broken by comparing the two paths' full undecided suffixes, however early they diverge.
Each node stores its suffix's rank within its step, so comparisons reuse the previous step's order.
"""

import math
from collections.abc import Sequence
from operator import itemgetter
from typing import Any, NamedTuple


class Transition(NamedTuple):
    """An outgoing edge of a state. Labels must be orderable and unique within that state."""

    label: Any
    target: int
    cost: int


# The outgoing transitions for one step, indexed by state.
Step = Sequence[Sequence[Transition]]


class _Node:
    __slots__ = ("parent", "move", "rank", "children", "references")

    def __init__(
        self, parent: "_Node | None", transition: Transition | None, rank: int
    ):
        self.parent = parent
        self.move = transition
        self.rank = rank
        self.children, self.references = [], 1
        if parent is not None:
            parent.children.append(self)
            parent.references += 1

    def release(self) -> None:
        node = self
        node.references -= 1
        while not node.references:
            node.parent.children.remove(node)
            node = node.parent
            node.references -= 1


class Trellis:
    """Tracks the minimum-cost path from ``start`` to each state, breaking ties by label order.

    Survivors that exceed the minimum cost by more than ``max_lag`` are pruned. This does not affect
    the result as long as the cost of any continuation differs by at most that much between states.
    """

    def __init__(self, start: int, max_lag: float = math.inf):
        self._max_lag = max_lag
        self._root = _Node(None, None, 0)
        self._survivors = {start: (0, self._root)}

    def advance(self, step: Step) -> list[Transition]:
        """Advance one step and return the newly finalized transitions."""
        best: dict[int, tuple[int, tuple, _Node, Transition]] = {}
        for state, (cost, node) in self._survivors.items():
            for transition in step[state]:
                total, suffix = cost + transition.cost, (node.rank, transition.label)
                if (
                    transition.target not in best
                    or (total, suffix) < best[transition.target][:2]
                ):
                    best[transition.target] = total, suffix, node, transition
        by_suffix = sorted(best.values(), key=itemgetter(1))
        max_cost = min(map(itemgetter(0), by_suffix)) + self._max_lag
        previous_survivors = self._survivors
        self._survivors = {
            transition.target: (total, _Node(node, transition, rank))
            for rank, (total, _, node, transition) in enumerate(by_suffix)
            if total <= max_cost
        }
        for _, node in previous_survivors.values():
            node.release()
        return self._coalesced()

    def as_moves(self) -> list[Transition]:
        """Collapse each survivor path into one transition, labelled by its rank among the paths."""
        return [
            Transition(node.rank, state, cost)
            for state, (cost, node) in self._survivors.items()
        ]

    def _coalesced(self) -> list[Transition]:
        finalized = []
        while self._root.references == 1 and self._root.children:
            self._root = self._root.children.pop()
            self._root.parent = None
            finalized.append(self._root.move)
        return finalized
