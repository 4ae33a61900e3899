"""Repair conversations so that each has an optional system turn followed by pairs of user and assistant turns.

Turns are ordered by ``turn`` with nulls first, then by role and text. Each turn is labelled with the first fault that
applies: *blank* if it is all whitespace, *duplicate* if an earlier turn has the same role and text, or *truncated* if
it doesn't end in ``.``, ``!`` or ``?``. Blank and duplicate turns are always deleted. Roles are identified by their
first character.

Texts stay in the JVM; the solver in ``edit_auction`` receives two characters per turn. Conversations of any length are
split into segments. The solver computes each segment's state transition costs, the transitions are composed in a tree
to find the state at every segment boundary, and each segment is then repaired between its entry and exit states. The
result is independent of where the boundaries fall.
"""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from claimlens.functions.sql import (
    with_columns,
    named_struct,
    aggregate_by,
    text,
    filter_without_pushdown,
)
from claimlens.llm import edit_auction
from claimlens.llm.edit_auction import (
    CLOSED,
    DELETE,
    NOBODY,
    SOUND,
    TRUNCATED,
    UNUSABLE,
    Transition,
)
from claimlens.operators.ordering import with_dense_key
from claimlens.operators.skew import salted_left_join, with_group_aggregates
from claimlens.storage import materialize_table

SEGMENT_TURNS = 64
SEGMENTS_PER_TASK = 1024

COUNT_COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

_SPACES = text(" \t\n\v\f\r")
_EDITS_SCHEMA = "array<struct<letter string, cost int, place int, role string>>"
_TRANSITIONS_SCHEMA = "array<struct<entry int, exit int, cost bigint>>"
_SHAPE_EXPR = f"""concat_ws('', zip_with(roles, faults, (role, fault) -> rpad(role, 1, ' ') ||
    CASE WHEN fault IS NULL THEN '{SOUND}' WHEN fault = 'truncated' THEN '{TRUNCATED}' ELSE '{UNUSABLE}' END))"""
_DIGESTS_PER_BATCH = 4096


def repair_conversations(
    conversations: DataFrame,
    segment_turns: int = SEGMENT_TURNS,
    segments_per_task: int = SEGMENTS_PER_TASK,
) -> DataFrame:
    """Repair rows of ``conv_id, turn, role, text`` at minimum cost, returning one row per conversation segment.

    Each row has ``conv_id``, a zero-based ``segment`` index, a ``whole`` flag for single-segment conversations, the
    ``repaired`` turns as ``role`` and ``text``, an ``audit`` string with one letter per edit (Delete, Insert, Keep,
    Rerole), and the ``COUNT_COLUMNS``, which are additive across segments. Cost ties are broken by choosing the
    lexicographically smallest audit string.

    A null role or text is treated as a single space, so null and empty texts are blank. Rows with a null ``conv_id``
    form one conversation. Repeated rows count as duplicates. Other columns are ignored, and empty input gives empty
    output. A task holds full texts, but at most ``segment_turns`` turns of a conversation at a time.
    """
    if segment_turns < 1 or segments_per_task < 2:
        raise ValueError(
            "A segment needs at least one turn, and a task at least two segments"
        )
    turns = conversations.selectExpr(
        "struct(conv_id) AS conv",
        "bigint(turn) AS turn",
        "coalesce(role, ' ') AS role",
        "coalesce(text, ' ') AS text",
    )
    long_conversations = materialize_table(
        aggregate_by(turns, ["conv"], length="count(*)").filter(
            f"length > {segment_turns}"
        )
    )
    max_length = long_conversations.selectExpr("max(length)").first()[0]
    if max_length is None:
        return _apply_edits(_whole(turns))

    turns_with_length = salted_left_join(
        turns, long_conversations, "conv", spread_by="turn, spark_partition_id()"
    )
    segmented_turns = _assign_segments(
        filter_without_pushdown(turns_with_length, "length IS NOT NULL"), segment_turns
    )
    segments = _build_segments(
        segmented_turns, (max_length - 1) // segment_turns, segments_per_task
    )
    return _apply_edits(_whole(turns_with_length.filter("length IS NULL"))).union(
        _apply_edits(segments)
    )


def summarize_repairs(
    repairs: DataFrame, expected: DataFrame | None = None
) -> DataFrame:
    """Aggregate :func:`repair_conversations` output to ``COUNT_COLUMNS``, ``audit`` and ``repaired_sha256``.

    Returns one row per conversation. ``gaps`` counts missing turn numbers, and ``illegal`` counts adjacent role pairs
    other than system-user, user-assistant and assistant-user. The digest is computed over the ``role:text`` lines.
    SHA-256 can't be parallelised, so a long conversation's segments are streamed through one task in order. Every
    ``conv_id`` in ``expected`` gets a row, with zero counts and the empty string's digest if it has no turns.
    """
    formatted = with_columns(
        repairs, lines="transform(repaired, turn -> turn.role || ':' || turn.text)"
    )
    single_segment = with_columns(
        formatted.filter("whole"), repaired_sha256=r"sha2(array_join(lines, '\n'), 256)"
    )
    columns = ["conv_id", *COUNT_COLUMNS, "audit", "repaired_sha256"]
    summaries = single_segment.select(columns).union(
        _joined(formatted.filter("NOT whole")).select(columns)
    )
    if expected is None:
        return summaries
    defaults = {
        **dict.fromkeys(COUNT_COLUMNS, "0L"),
        "audit": "''",
        "repaired_sha256": "sha2('', 256)",
    }
    expected_keys = expected.selectExpr("struct(conv_id) AS conv").distinct()
    return expected_keys.join(
        with_columns(summaries, conv="struct(conv_id)"), "conv", "full"
    ).selectExpr(
        "conv.conv_id",
        *(
            f"IF(audit IS NULL, {value}, {name}) AS {name}"
            for name, value in defaults.items()
        ),
    )


def _classify_fault(text_expr: str, is_duplicate_expr: str) -> str:
    last_char_expr = f"right(rtrim({_SPACES}, {text_expr}), 1)"
    return f"""CASE WHEN {last_char_expr} = '' THEN 'blank' WHEN {is_duplicate_expr} THEN 'duplicate'
                    WHEN {last_char_expr} NOT IN ('.', '!', '?') THEN 'truncated' END"""


def _whole(turns: DataFrame) -> DataFrame:
    """Build the segment rows for conversations that fit in a single segment."""
    conversations = aggregate_by(
        turns, ["conv"], turns="sort_array(collect_list(struct(turn, role, text)))"
    )
    is_duplicate_expr = "exists(slice(turns, 1, place), other -> other.role = own.role AND other.text = own.text)"
    return with_columns(
        conversations,
        segment="0L",
        whole="true",
        roles="turns.role",
        faults=f"transform(turns, (own, place) -> {_classify_fault('own.text', is_duplicate_expr)})",
        turn_before="bigint(NULL)",
        role_before="string(NULL)",
        entry=str(NOBODY),
        exit=str(CLOSED),
    )


def _assign_segments(turns: DataFrame, segment_turns: int) -> DataFrame:
    """Add a zero-based position (``place``) and ``segment`` to long conversations' turns using a distributed sort."""
    sort_columns = ["conv", "turn", "role", "text", "origin"]
    numbered = with_dense_key(
        with_columns(turns, origin="spark_partition_id()"), "line", sort_columns
    )
    offsets = materialize_table(aggregate_by(numbered, ["conv"], start="min(line)"))
    return with_columns(
        salted_left_join(numbered, offsets, "conv", "line"),
        place="line - start",
        segment=f"place div {segment_turns}",
    )


def _build_segments(
    segmented_turns: DataFrame, last_segment: int, segments_per_task: int
) -> DataFrame:
    """Build the segment rows for long conversations, each with its preceding turn and its entry and exit states."""
    keys = ["conv", "segment"]
    turn_metadata = materialize_table(
        with_columns(
            segmented_turns,
            digest="unhex(sha2(text, 256))",
            text=f"right(rtrim({_SPACES}, text), 1)",
        )
    )
    with_first_seen = with_group_aggregates(
        turn_metadata, ["conv", "role", "digest"], "place", first_seen="min(place)"
    )
    segment_metadata = aggregate_by(
        with_columns(
            with_first_seen, fault=_classify_fault("text", "place > first_seen")
        ),
        keys,
        marks="sort_array(collect_list(struct(place, turn, role, fault)))",
        closing="max(place) + 1 = max(length)",
    ).selectExpr(
        *keys,
        "closing",
        "marks.role AS roles",
        "marks.fault AS faults",
        "element_at(marks, -1) AS last",
    )
    transitions = arrow_udf(_compute_transitions, _TRANSITIONS_SCHEMA)(
        expr(_SHAPE_EXPR), "closing"
    )
    segment_metadata = materialize_table(
        segment_metadata.withColumn("crossings", transitions)
    )

    previous_turns = segment_metadata.selectExpr(
        "conv",
        "segment + 1 AS segment",
        "last.turn AS turn_before",
        "last.role AS role_before",
    )
    resolved = segment_metadata.join(
        _resolve_boundary_states(segment_metadata, last_segment, segments_per_task),
        keys,
    ).join(previous_turns, keys, "left")
    texts = aggregate_by(
        segmented_turns,
        keys,
        turns="sort_array(collect_list(struct(turn, role, text)))",
    )
    return with_columns(texts.join(resolved, keys, "left"), whole="false")


def _resolve_boundary_states(
    segments: DataFrame, last_segment: int, fan_in: int
) -> DataFrame:
    """Find each segment's ``entry`` and ``exit`` state by recursively composing groups of up to ``fan_in`` segments."""
    groups = aggregate_by(
        segments.selectExpr(
            "conv",
            f"segment div {fan_in} AS segment",
            "struct(segment, crossings) AS run",
        ),
        ["conv", "segment"],
        runs="sort_array(collect_list(run)).crossings",
    )
    if last_segment < fan_in:
        groups = with_columns(groups, entry=str(NOBODY), exit=str(CLOSED))
    else:
        groups = materialize_table(
            groups.withColumn(
                "crossings",
                arrow_udf(_compose_transition_groups, _TRANSITIONS_SCHEMA)("runs"),
            )
        )
        groups = groups.join(
            _resolve_boundary_states(groups, last_segment // fan_in, fan_in),
            ["conv", "segment"],
        )
    resolved = groups.withColumn(
        "via",
        arrow_udf(_compute_group_boundaries, "array<int>")("runs", "entry", "exit"),
    )
    return resolved.selectExpr(
        "conv", "segment", "via", "explode(sequence(0, size(via) - 2)) AS nth"
    ).selectExpr(
        "conv",
        f"segment * {fan_in} + nth AS segment",
        "via[nth] AS entry",
        "via[nth + 1] AS exit",
    )


def _apply_edits(segments: DataFrame) -> DataFrame:
    solved = with_columns(
        segments.withColumn(
            "edits",
            arrow_udf(_solve_edits, _EDITS_SCHEMA)(expr(_SHAPE_EXPR), "entry", "exit"),
        ),
        numbers="array_distinct(array_compact(array_prepend(turns.turn, turn_before)))",
        initials="transform(array_compact(array_prepend(roles, role_before)), role -> left(role, 1))",
    )
    repaired_turn_expr = named_struct(
        role="coalesce(e.role, roles[e.place])",
        text="IF(e.place IS NULL, '', turns[e.place].text)",
    )
    gap_count_expr = (
        "try_subtract(array_max(numbers), array_min(numbers)) - (size(numbers) - 1)"
    )
    illegal_pairs_expr = "filter(initials, (initial, place) -> get(initials, place - 1) || initial NOT IN ('su', 'ua', 'au'))"
    return solved.selectExpr(
        "conv.conv_id",
        "segment",
        "whole",
        f"transform(filter(edits, e -> e.letter <> '{DELETE}'), e -> {repaired_turn_expr}) AS repaired",
        "array_join(edits.letter, '') AS audit",
        f"IF(size(numbers) = 0, 0, {gap_count_expr}) AS gaps",
        *(
            f"bigint(size(filter(faults, f -> f = '{fault}'))) AS {fault}"
            for fault in ("blank", "duplicate", "truncated")
        ),
        f"bigint(size({illegal_pairs_expr})) AS illegal",
        "aggregate(edits.cost, 0L, (total, cost) -> total + cost) AS cost",
    )


def _joined(segments: DataFrame) -> DataFrame:
    """Merge segments into one summary row per conversation."""
    serialised = segments.selectExpr(
        "conv_id",
        *COUNT_COLUMNS,
        "audit",
        r"binary(array_join(lines, '\n')) AS content",
        "segment",
    )
    sorted_segments = serialised.repartition("conv_id").sortWithinPartitions(
        "conv_id", "segment"
    )
    output_schema = serialised.selectExpr(
        "conv_id", *COUNT_COLUMNS, "audit", "audit AS repaired_sha256"
    ).schema.toNullable()
    return sorted_segments.mapInArrow(_join_segments, output_schema)


def _join_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = None

    def iter_segments() -> Iterator[dict]:
        nonlocal schema
        for batch in batches:
            schema = batch.drop_columns(["content", "segment"]).schema.append(
                pa.field("repaired_sha256", pa.string())
            )
            yield from batch.to_pylist()

    def merge_segments(conv_id: object, segments: Iterable[dict]) -> dict:
        totals, audit, digest, separator = (
            dict.fromkeys(COUNT_COLUMNS, 0),
            bytearray(),
            hashlib.sha256(),
            b"",
        )
        for segment in segments:
            totals = {
                name: None if None in (n, segment[name]) else n + segment[name]
                for name, n in totals.items()
            }
            audit += segment["audit"].encode()
            if segment["content"]:
                digest.update(separator + segment["content"])
                separator = b"\n"
        return {
            "conv_id": conv_id,
            **totals,
            "audit": audit.decode(),
            "repaired_sha256": digest.hexdigest(),
        }

    summaries = (
        merge_segments(*group)
        for group in groupby(iter_segments(), lambda segment: segment["conv_id"])
    )
    for rows in batched(summaries, _DIGESTS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(rows, schema)


def _solve_edits(shapes: pa.Array, entries: pa.Array, exits: pa.Array) -> pa.Array:
    """Solve each distinct (shape, entry, exit) only once, since most conversations share a few shapes."""
    cases = list(zip(shapes.to_pylist(), entries.to_pylist(), exits.to_pylist()))
    case_indices = {case: index for index, case in enumerate(dict.fromkeys(cases))}
    edit_type = pa.struct(
        {
            "letter": pa.string(),
            "cost": pa.int32(),
            "place": pa.int32(),
            "role": pa.string(),
        }
    )
    solutions = pa.array(
        [edit_auction.find_min_cost_edits(*case) for case in case_indices],
        pa.list_(edit_type),
    )
    return solutions.take([case_indices[case] for case in cases])


def _compute_transitions(shapes: pa.Array, closing: pa.Array) -> pa.Array:
    return _transitions_to_arrow(
        map(edit_auction.crossings, shapes.to_pylist(), closing.to_pylist())
    )


def _compose_transition_groups(groups: pa.Array) -> pa.Array:
    return _transitions_to_arrow(
        [
            transition
            for entry in edit_auction.OPEN_STATES
            for transition, _ in edit_auction.compose_transitions(segments, entry)
        ]
        for segments in map(_parse_transition_group, groups)
    )


def _compute_group_boundaries(
    groups: pa.Array, entries: pa.Array, exits: pa.Array
) -> pa.Array:
    boundary_states = [
        next(
            states
            for transition, states in edit_auction.compose_transitions(segments, entry)
            if transition.exit == exit
        )
        for segments, entry, exit in zip(
            map(_parse_transition_group, groups), entries.to_pylist(), exits.to_pylist()
        )
    ]
    return pa.array(boundary_states, pa.list_(pa.int32()))


def _parse_transition_group(group: pa.ListScalar) -> list[list[Transition]]:
    return [
        [Transition(**transition) for transition in segment]
        for segment in group.as_py()
    ]


def _transitions_to_arrow(transition_lists: Iterable[list[Transition]]) -> pa.Array:
    return pa.array(
        list(transition_lists),
        pa.list_(
            pa.struct({"entry": pa.int32(), "exit": pa.int32(), "cost": pa.int64()})
        ),
    )
