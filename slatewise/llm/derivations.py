"""Minimum-cost repair of a sequence of chat turns, using Knuth's (1977) lightest derivation algorithm.

A conversation is well formed if its role initials match ``(s?(ua)+)?``. A repair is described by two item types:

* an *edit* item is a transition between two states of that pattern over one turn and any turns inserted before it;
* a *span* item is a transition over all turns up to a given position.

The hyperedge ``span(n, p, q), edit(n, q, r) -> span(n + 1, p, r)`` sums the costs and concatenates the audits. This is
a superior function of the weights (cost, audit): it is non-decreasing in each argument and never less than either. An
item's weight is therefore final when it is first popped from the agenda, and no item heavier than the goal is expanded.
"""

import heapq
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from dataclasses import astuple, dataclass
from typing import NamedTuple

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, CLOSED = range(5)
OPEN_STATES = range(CLOSED)
KEEP, REROLE, DELETE, INSERT = "KRDI"
SOUND, TRUNCATED, USELESS = "+~-"

_SPAN, _EDIT = range(2)
# Placeholder for the turns before an edit item. It sorts before any letter, so a span never sorts before its last edit.
_SORT_FIRST_PREFIX = " "

Weight = tuple[int, str]


@dataclass(frozen=True)
class EditCosts:
    """Cost per edit type. Keeping a turn is free; ``truncated`` is added for each truncated turn that is not deleted."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self):
        if min(astuple(self)) < 0 or self.insert == 0:
            raise ValueError(
                "No cost may be negative, and inserting must cost something"
            )


class Step(NamedTuple):
    """A transition from state ``source`` to state ``target`` over a sequence of turns."""

    source: int
    target: int
    cost: int
    audit: str


def lightest_derivations(
    axioms: Iterable[tuple[Weight, Hashable]],
    hyperedges: Callable[[Hashable], Iterable[tuple[Hashable, Sequence[Hashable]]]],
    combine: Callable[..., Weight],
) -> Iterator[tuple[Hashable, Weight]]:
    """Yield every derivable item with its minimum weight, in ascending order of weight.

    ``hyperedges(item)`` returns the (head, tails) pairs whose tails include the item. ``combine`` must be a superior
    function that computes the head's weight from the weights of the tails.
    """
    agenda, chart = sorted(axioms), {}
    while agenda:
        weight, item = heapq.heappop(agenda)
        if item in chart:
            continue
        chart[item] = weight
        yield item, weight
        for head, tails in hyperedges(item):
            if head not in chart and all(map(chart.__contains__, tails)):
                heapq.heappush(agenda, (combine(*map(chart.get, tails)), head))


def _extend_weight(span: Weight, edit: Weight) -> Weight:
    return span[0] + edit[0], span[1] + edit[1].removeprefix(_SORT_FIRST_PREFIX)


def find_min_cost_spans(
    candidates: Sequence[Sequence[Step]], sources: Sequence[int]
) -> Iterator[Step]:
    """Yield the minimum-cost path per (source, target), cheapest first, using one step from each candidate list."""

    def hyperedges(item: tuple[int, int, int, int]) -> Iterator[tuple[tuple, tuple]]:
        item_type, position, from_state, to_state = item
        if item_type == _SPAN:
            state_triples = [
                (from_state, to_state, target) for target in range(CLOSED + 1)
            ]
        else:
            state_triples = [(source, from_state, to_state) for source in sources]
        for source, middle, target in state_triples:
            yield (_SPAN, position + 1, source, target), (
                (_SPAN, position, source, middle),
                (_EDIT, position, middle, target),
            )

    axioms = [((0, ""), (_SPAN, 0, source, source)) for source in sources]
    for position, steps in enumerate(candidates):
        axioms += [
            (
                (step.cost, _SORT_FIRST_PREFIX + step.audit),
                (_EDIT, position, step.source, step.target),
            )
            for step in steps
        ]
    for (item_type, position, source, target), weight in lightest_derivations(
        axioms, hyperedges, _extend_weight
    ):
        if item_type == _SPAN and position == len(candidates):
            yield Step(source, target, *weight)


def _get_expected_turn(state: int) -> tuple[str, int]:
    """Return the next expected role and the state after its turn."""
    return (
        ("assistant", AFTER_ASSISTANT) if state == AFTER_USER else ("user", AFTER_USER)
    )


def _get_next_state(state: int, edit: str, initial: str) -> int | None:
    """Return the state after editing a turn with the given role initial, or None if it cannot be kept in ``state``."""
    expected_role, next_state = _get_expected_turn(state)
    if edit == DELETE:
        return state
    if edit != KEEP or initial == expected_role[0]:
        return next_state
    return AFTER_SYSTEM if (state, initial) == (START, "s") else None


def build_turn_steps(initial: str, condition: str, costs: EditCosts) -> list[Step]:
    """Return the minimum-cost edit of one turn for each pair of states, including turns inserted before it.

    Only a step to ``CLOSED`` inserts turns after its own. As a result, no span's audit is a prefix of a competing
    audit, so their order does not depend on later turns.
    """
    penalty = costs.truncated * (condition == TRUNCATED)
    cost_by_edit = {DELETE: costs.delete} | (
        {} if condition == USELESS else {KEEP: penalty, REROLE: costs.rerole + penalty}
    )
    steps = []
    for source in OPEN_STATES:
        state = source
        # Two insertions are enough: a third would return to the state reached after the first.
        for n_before in range(3):
            for edit, cost in cost_by_edit.items():
                if (target := _get_next_state(state, edit, initial)) is not None:
                    n_after = {AFTER_SYSTEM: 2, AFTER_USER: 1}.get(target, 0)
                    cost = cost + n_before * costs.insert
                    audit = INSERT * n_before + edit
                    steps.append(Step(source, target, cost, audit))
                    steps.append(
                        Step(
                            source,
                            CLOSED,
                            cost + n_after * costs.insert,
                            audit + INSERT * n_after,
                        )
                    )
            state = _get_expected_turn(state)[1]
    return list({step[:2]: step for step in sorted(steps, reverse=True)}.values())


def compact_audits(steps: Iterable[Step]) -> list[Step]:
    """Replace each audit with an order-preserving two-character code: a letter for its rank, then the target state."""
    ranked = enumerate(sorted(steps, key=lambda step: step.audit))
    return [
        step._replace(audit=f"{chr(ord('a') + rank)}{step.target}")
        for rank, step in ranked
    ]


def replay_edits(step: Step, initials: str) -> Iterator[tuple[int | None, str | None]]:
    """Yield each repaired turn's original position (None if inserted) and new role (None if kept)."""
    state, position = step.source, 0
    for edit in step.audit:
        if edit != DELETE:
            yield None if edit == INSERT else position, (
                None if edit == KEEP else _get_expected_turn(state)[0]
            )
        state = _get_next_state(state, edit, initials[position : position + 1])
        position += edit != INSERT
