"""Minimum-cost edits that make a conversation match ``(system? (user assistant)+)?``.

A conversation is encoded as one symbol per row: ``s``, ``u`` or ``a`` for its role's initial and
``o`` for any other role, uppercased if the text is truncated, or ``x`` if the row must be deleted.
Each row is one `Trellis` step, labelled ``D``, ``K``, ``R``, ``IK`` or ``IR``. The labels are
prefix-free, so ordering paths by label is equivalent to ordering their audit strings.
"""

from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass
from itertools import chain

from stemwood.llm.viterbi import Transition, Step, Trellis

EMPTY, INSTRUCTED, ASKED, ANSWERED = STATES = range(4)

_NEXT_STATE = {EMPTY: ASKED, INSTRUCTED: ASKED, ASKED: ANSWERED, ANSWERED: ASKED}
_ROLE_BY_TARGET_STATE = {ASKED: "user", ANSWERED: "assistant"}
_INSERTS_TO_FINISH = {EMPTY: 0, INSTRUCTED: 2, ASKED: 1, ANSWERED: 0}


@dataclass(frozen=True)
class EditCosts:
    """Cost per edit. Keeping a row is free; ``truncated`` is added per retained truncated row."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self):
        if min(astuple(self)) < 0 or not self.insert:
            raise ValueError(
                "No cost may be negative, and an insert must cost something"
            )


class ConversationEditor:
    """Finds the minimum-cost edits for a conversation, or for the segments of a long one."""

    def __init__(self, costs: EditCosts):
        self._costs = costs
        self._steps = {
            symbol: [list(self._moves(state, symbol)) for state in STATES]
            for symbol in "suaoSUAOx"
        }
        self._finish = [
            [Transition("I" * n, ANSWERED, n * costs.insert)]
            for n in map(_INSERTS_TO_FINISH.get, STATES)
        ]
        # Pruning bound: any state can join another's path with two inserts or an insert and a delete.
        self._max_lag = costs.insert + max(costs.insert, costs.delete)

    def edit(
        self, symbols: str, start_state: int = EMPTY, end_state: int | None = None
    ) -> dict:
        """Return the ``audit``, its ``cost``, and each output message's ``row`` and new ``role``.

        ``row`` is None for inserted messages, and ``role`` is None for kept ones. If ``end_state``
        is None, the conversation ends with these rows.
        """
        final_step = self._finish
        if end_state is not None:
            final_step = [
                [Transition("", state, 0)] * (state == end_state) for state in STATES
            ]
        steps = chain(map(self._steps.get, symbols), [final_step])
        labels, cost, messages, state = [], 0, [], start_state
        for row, transition in enumerate(self._decode(steps, start_state)):
            for edit in transition.label.removeprefix("D"):
                state = transition.target if edit == "K" else _NEXT_STATE[state]
                role = None if edit == "K" else _ROLE_BY_TARGET_STATE[state]
                messages.append({"row": None if edit == "I" else row, "role": role})
            labels.append(transition.label)
            cost += transition.cost
        return {"audit": "".join(labels), "cost": cost, "messages": messages}

    def as_one_step(self, symbols: str) -> Step:
        """Collapse these rows into one step holding the best path between each pair of states."""
        trellises = [Trellis(state, self._max_lag) for state in STATES]
        for symbol in symbols:
            for trellis in trellises:
                trellis.advance(self._steps[symbol])
        return [trellis.as_moves() for trellis in trellises]

    def states_after(self, segments: Iterable[Step]) -> Iterator[int | None]:
        """Yield each segment's end state on the best path, or None for the last segment."""
        transitions = self._decode(chain(segments, [self._finish]), EMPTY)
        previous = next(transitions)
        current = next(transitions)
        for transition in transitions:
            yield previous.target
            previous, current = current, transition
        yield None

    def _decode(self, steps: Iterable[Step], start_state: int) -> Iterator[Transition]:
        return chain.from_iterable(
            map(Trellis(start_state, self._max_lag).advance, steps)
        )

    def _moves(self, state: int, symbol: str) -> Iterator[Transition]:
        costs = self._costs
        yield Transition("D", state, costs.delete)
        if symbol == "x":
            return
        role_initial = symbol.lower()
        cost = costs.truncated * symbol.isupper()
        if (state, role_initial) == (EMPTY, "s"):
            yield Transition("K", INSTRUCTED, cost)
        for insert_prefix in ("", "I"):
            state = _NEXT_STATE[state]
            cost = cost + costs.insert * len(insert_prefix)
            if _ROLE_BY_TARGET_STATE[state].startswith(role_initial):
                yield Transition(f"{insert_prefix}K", state, cost)
            else:
                yield Transition(f"{insert_prefix}R", state, cost + costs.rerole)
