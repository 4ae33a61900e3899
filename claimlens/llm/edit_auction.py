"""Find minimum-cost edits that make turns alternate, using the auction algorithm for shortest paths (Bertsekas, 1991).

Each lattice node is a (turns consumed, last speaker) pair, and each edge is an edit. Every node has a price that never
exceeds an outgoing edge's cost plus the price of its target; an edge is *tight* when the two are equal. A single path
is extended from the origin along tight edges. If its last node has none, that node's price rises and the path
contracts.

When the path reaches the destination, the prices are an optimal dual solution, so every minimum-cost repair uses only
tight edges. The path always takes the tight edge with the smallest edit letter, and a skipped edge can't become tight
behind it, since prices only rise. The result is therefore the lexicographically smallest minimum-cost path.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
TRUNCATION_COST = 1

# States track the last speaker. A conversation may end only when it is empty or after an assistant turn.
NOBODY, SYSTEM, USER, ASSISTANT, CLOSED = range(5)
OPEN_STATES = (NOBODY, SYSTEM, USER, ASSISTANT)
_NEXT_STATE = {
    (NOBODY, "s"): SYSTEM,
    (NOBODY, "u"): USER,
    (SYSTEM, "u"): USER,
    (USER, "a"): ASSISTANT,
    (ASSISTANT, "u"): USER,
}

# A shape encodes each turn as two characters: the first character of its role, and one of these status codes.
SOUND, TRUNCATED, UNUSABLE = ".tx"

# One deletion and two insertions are enough to compensate for being in a different state. A path through a segment
# that exceeds the minimum cost by more than this is therefore never part of an optimal repair.
_RESYNC_COST = COSTS[DELETE] + 2 * COSTS[INSERT]

_Node = tuple[int, int]


class Edit(NamedTuple):
    """A single edit, with the index of the turn it consumes (``place``) and the role it assigns, where applicable."""

    letter: str
    cost: int
    place: int | None
    role: str | None


class Transition(NamedTuple):
    """The minimum cost of traversing a segment from an entry state to an exit state."""

    entry: int
    exit: int
    cost: int


def find_min_cost_edits(
    shape: str, entry: int = NOBODY, exit: int = CLOSED
) -> list[Edit]:
    """Return the minimum-cost edits between two states, breaking ties lexicographically by edit letters."""
    return next(
        edits
        for state, edits in _search_edit_paths(shape, entry, closing=exit == CLOSED)
        if state == exit
    )


def crossings(shape: str, closing: bool) -> list[Transition]:
    """Return all segment transitions an optimal repair may use, ordered by edit letters for each entry state."""
    candidates = [
        (
            "".join(edit.letter for edit in edits),
            Transition(entry, state, sum(edit.cost for edit in edits)),
        )
        for entry in OPEN_STATES
        for state, edits in _search_edit_paths(shape, entry, closing)
    ]
    return [transition for _, transition in sorted(candidates)]


def compose_transitions(
    segments: Sequence[Sequence[Transition]], entry: int
) -> list[tuple[Transition, list[int]]]:
    """Compose the :func:`crossings` of consecutive segments, returning each transition with its boundary states."""
    paths = [(0, [entry])]
    for segment in segments:
        candidates = [
            (cost + step.cost, states, step.exit)
            for cost, states in paths
            for step in segment
            if step.entry == states[-1]
        ]
        best = {}
        for rank, (cost, _, state) in enumerate(candidates):
            best[state] = min(best.get(state, (cost, rank)), (cost, rank))
        paths = [
            (cost, [*states, state])
            for rank, (cost, states, state) in enumerate(candidates)
            if best[state] == (cost, rank)
        ]
    return [(Transition(entry, states[-1], cost), states) for cost, states in paths]


def _search_edit_paths(
    shape: str, entry: int, closing: bool
) -> Iterator[tuple[int, list[Edit]]]:
    """Yield the segment's exit states and the edits that reach them, in ascending order of cost."""
    turns = list(zip(shape[::2], shape[1::2]))
    edges = {
        (position, state): _outgoing_edges(turns, position, state, closing)
        for position in range(len(turns) + 1)
        for state in range(5)
    }

    # A lower bound on the cost of the remaining turns is a valid initial price, and avoids most bidding iterations.
    min_costs = [
        {SOUND: 0, TRUNCATED: TRUNCATION_COST, UNUSABLE: COSTS[DELETE]}[status]
        for _, status in turns
    ]
    prices = {(position, state): sum(min_costs[position:]) for position, state in edges}

    origin, max_cost = (0, entry), math.inf
    path: list[tuple[Edit | None, _Node]] = [(None, origin)]
    while prices[origin] <= max_cost:
        node = path[-1][1]
        if not edges[node]:
            yield node[1], [edit for edit, _ in path if edit]
            max_cost = min(max_cost, prices[origin] + _RESYNC_COST)
        bids = [
            (edit.cost if edit else 0) + prices[target] for edit, target in edges[node]
        ]
        min_bid = min(bids, default=math.inf)
        if prices[node] == min_bid:
            path.append(edges[node][bids.index(min_bid)])
        else:
            prices[node] = min_bid
            if node != origin:
                path.pop()


def _outgoing_edges(
    turns: list[tuple[str, str]], position: int, state: int, closing: bool
) -> list[tuple[Edit | None, _Node]]:
    """Return a node's edges in edit letter order. Insertions occur only before a turn or at the conversation's end."""
    next_role, next_state = (
        ("assistant", ASSISTANT) if state == USER else ("user", USER)
    )
    insertion = Edit(INSERT, COSTS[INSERT], None, next_role), (position, next_state)
    if position == len(turns):
        if not closing or state == CLOSED:
            return []
        return (
            [(None, (position, CLOSED))]
            if state in (NOBODY, ASSISTANT)
            else [insertion]
        )

    role_initial, status = turns[position]
    edges = [
        (Edit(DELETE, COSTS[DELETE], position, None), (position + 1, state)),
        insertion,
    ]
    if status != UNUSABLE:
        penalty = TRUNCATION_COST * (status == TRUNCATED)
        if (state, role_initial) in _NEXT_STATE:
            edges.append(
                (
                    Edit(KEEP, COSTS[KEEP] + penalty, position, None),
                    (position + 1, _NEXT_STATE[state, role_initial]),
                )
            )
        edges.append(
            (
                Edit(REROLE, COSTS[REROLE] + penalty, position, next_role),
                (position + 1, next_state),
            )
        )
    return edges
