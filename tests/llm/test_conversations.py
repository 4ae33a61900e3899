"""Tests for conversation repair against a search over all edit scripts. All turns are synthetic."""

import hashlib
import heapq
import random
import re
from collections import defaultdict
from itertools import pairwise, product

import pytest

from claimlens.llm import conversations, edit_auction
from tests.builders import make_dataframe
from tests.comparing import assert_same_rows
from tests.llm.corpus import with_clashing_columns

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def find_min_cost_edit_script(turns):
    """Return the cost, audit and lines of the cheapest valid repair of ``(role, text, fault)`` turns (uniform-cost search)."""
    heap, visited = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, position, initials, lines = heapq.heappop(heap)
        if (
            not re.fullmatch("s?(ua)*u?", initials)
            or (position, initials[-1:]) in visited
        ):
            continue
        visited.add((position, initials[-1:]))
        if position == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, lines
        edits = [("I", 2, 0, role, "") for role in ("user", "assistant")]
        if position < len(turns):
            role, text, fault = turns[position]
            heapq.heappush(heap, (cost + 3, audit + "D", position + 1, initials, lines))
            if fault in (None, "truncated"):
                edits += [("K", bool(fault), 1, role, text)]
                edits += [
                    ("R", 2 + bool(fault), 1, new_role, text)
                    for new_role in ("user", "assistant")
                ]
        for op, edit_cost, consumed, role, text in edits:
            next_state = initials + (role[:1] or "?"), (*lines, f"{role}:{text}")
            heapq.heappush(
                heap, (cost + edit_cost, audit + op, position + consumed, *next_state)
            )


def reference_report(rows, expected_ids=()):
    """Yield the expected ``summarize_repairs`` row for each conversation."""
    grouped = defaultdict(list, {conv_id: [] for conv_id in expected_ids})
    for conv_id, turn, role, text in rows:
        grouped[conv_id].append(
            (
                turn is not None,
                turn,
                " " if role is None else role,
                " " if text is None else text,
            )
        )
    for conv_id, conv_rows in grouped.items():
        turns, seen = [], set()
        for _, _, role, text in sorted(conv_rows):
            last_char = text.strip(" \t\n\v\f\r")[-1:]
            fault_flags = {
                "blank": not last_char,
                "duplicate": (role, text) in seen,
                "truncated": last_char not in ".!?",
            }
            turns.append(
                (
                    role,
                    text,
                    next(
                        (kind for kind, applies in fault_flags.items() if applies), None
                    ),
                )
            )
            seen.add((role, text))
        turn_numbers = {turn for _, turn, _, _ in conv_rows} - {None}
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        fault_counts = [
            sum(turn[2] == kind for turn in turns)
            for kind in ("blank", "duplicate", "truncated")
        ]
        invalid_transitions = sum(
            prev[0][:1] + curr[0][:1] not in ("su", "ua", "au")
            for prev, curr in pairwise(turns)
        )
        cost, audit, lines = find_min_cost_edit_script(turns)
        yield conv_id, gaps, *fault_counts, invalid_transitions, cost, audit, hashlib.sha256(
            "\n".join(lines).encode()
        ).hexdigest()


def make_random_conversation(conv_id, length, seed):
    rng, rows = random.Random(seed), []
    for turn in range(length):
        role = rng.choice(
            [("user", "assistant")[turn % 2]] * 5 + ["user", "system", "tool", None]
        )
        text = rng.choice(
            [f"Line {turn}."] * 5
            + [f"Line {turn}", "Again?", " \n", None, f"É {turn}! \t"]
        )
        rows += [(conv_id, turn, role, text)] * rng.choice([1] * 8 + [0, 2])
    return rows


def make_edge_case_turns():
    return [
        (1, None, "user", "No number."),
        (1, None, "assistant", "Neither."),
        (2, 0, None, None),
        (3, 0, "system", "Alone."),
        (4, 5, "user", "b tie."),
        (4, 5, "user", "a tie"),
        (4, -3, "", "No role!"),
        (4, 9, "agent", "Known by its initial. "),
        (5, 0, "user", "word " * 200_000 + "end."),
        (5, 1, "User", ""),
        (None, 1, "assistant", "No id."),
        (None, 1, "assistant", "No id."),
    ]


def test_edits_minimize_cost_with_lexicographic_tie_break_for_all_short_shapes():
    fault_by_marker = {".": None, "t": "truncated", "x": "blank"}
    turn_codes = [*map("".join, product("sua?", ".t")), "ux"]
    for shape in (
        shape for length in range(5) for shape in product(turn_codes, repeat=length)
    ):
        edits = edit_auction.find_min_cost_edits("".join(shape))
        actual = sum(edit.cost for edit in edits), "".join(
            edit.letter for edit in edits
        )
        assert (
            actual
            == find_min_cost_edit_script(
                [(initial, "", fault_by_marker[marker]) for initial, marker in shape]
            )[:2]
        )


def test_composed_segments_match_unsegmented_edit_script():
    rng = random.Random(1)
    for _ in range(300):
        segments = [
            "".join(
                rng.choice("ssuuaa?") + rng.choice("...tx")
                for _ in range(rng.randint(1, 4))
            )
            for _ in range(rng.randint(1, 6))
        ]
        transitions = [
            edit_auction.crossings(segment, closing=n == len(segments))
            for n, segment in enumerate(segments, start=1)
        ]
        ((composed, states),) = edit_auction.compose_transitions(
            transitions, edit_auction.NOBODY
        )
        segment_edits = [
            edit_auction.find_min_cost_edits(segment, *ends)
            for segment, ends in zip(segments, pairwise(states))
        ]
        expected = edit_auction.find_min_cost_edits("".join(segments))
        assert [edit.letter for edits in segment_edits for edit in edits] == [
            edit.letter for edit in expected
        ]
        assert composed.cost == sum(edit.cost for edit in expected)


@pytest.mark.parametrize(
    ("segment_turns", "segments_per_task"), [(1000, 2), (16, 1024), (1, 8)]
)
def test_repair_summary_matches_reference_for_any_segment_size(
    spark, segment_turns, segments_per_task
):
    rows = (
        [row for n in range(10, 90) for row in make_random_conversation(n, n % 9, n)]
        + make_random_conversation(7, 200, 7)
        + make_edge_case_turns()
    )
    turns_df = with_clashing_columns(
        make_dataframe(spark, SCHEMA, rows).repartition(3),
        "conv",
        "length",
        "segment",
        "whole",
    )
    repairs_df = conversations.repair_conversations(
        turns_df, segment_turns, segments_per_task
    )
    expected_ids_df = make_dataframe(
        spark, "conv_id bigint", [(1,), (1,), (None,), (-1,)]
    )
    assert_same_rows(
        conversations.summarize_repairs(repairs_df, expected_ids_df).collect(),
        reference_report(rows, [-1]),
    )


def test_repaired_turns_are_returned(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hi!"),
        (1, 1, "user", "Hi!"),
        (1, 3, "user", "Hello?"),
    ]
    (actual,) = conversations.repair_conversations(
        make_dataframe(spark, SCHEMA, [*rows, (1, 4, "user", "Bye.")])
    ).collect()
    assert (actual.audit, actual.cost, actual.gaps, actual.whole) == (
        "KKDIKR",
        7,
        1,
        True,
    )
    assert [tuple(turn) for turn in actual.repaired] == [
        ("system", "Be brief."),
        ("user", "Hi!"),
        ("assistant", ""),
        ("user", "Hello?"),
        ("assistant", "Bye."),
    ]


def test_skewed_conversation_is_repaired_in_bounded_segments(spark, like_a_cluster):
    rows = (
        make_random_conversation(1, 700, 3)
        + [(1, 5, "user", "Again?")] * 300
        + make_random_conversation(2, 6, 4)
    )
    repairs_df = conversations.repair_conversations(
        make_dataframe(spark, SCHEMA, rows).repartition(4)
    )
    segments = (
        repairs_df.filter("conv_id = 1")
        .selectExpr("audit", "spark_partition_id() AS task")
        .collect()
    )
    assert (
        max(len(row.audit.replace("I", "")) for row in segments)
        == conversations.SEGMENT_TURNS
    )
    assert len({row.task for row in segments}) > 4
    assert_same_rows(
        conversations.summarize_repairs(repairs_df).collect(), reference_report(rows)
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        conversations.summarize_repairs(
            conversations.repair_conversations(make_dataframe(spark, SCHEMA, []))
        ).count()
        == 0
    )
