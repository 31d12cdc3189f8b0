"""Format conversations as training text with a chat template, and validate turn order with a finite-state machine.

Everything is a Spark SQL expression. Long conversations are sorted across the cluster and split into parts with a
fixed number of turns. Each part is reduced to a table of its end state for every start state, and only these tables
are merged, with bounded fan-in. No task therefore collects a huge conversation, however its turns are numbered.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gleanery.operators.joins import lookup_join, materialize_with_stats
from gleanery.sources.scratch import materialize

TURNS_PER_PART = 1024
START_STATE = "start"


@dataclass(frozen=True)
class TurnFormat:
    """The markers around a role's text, and whether the text and the closing marker count towards the loss."""

    opening: str
    closing: str
    learn_text: bool = False
    learn_closing: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Defines the format of each role's turns and the allowed order of roles.

    ``transitions`` maps each state and allowed role to the next state. The state machine begins in ``start``, and a
    conversation is complete if it ends in one of the ``final`` states. A role missing from ``roles`` is rendered as
    ``name_marker``, the role name, and then the turn in the ``other`` format.
    """

    begin: str
    roles: Mapping[str, TurnFormat]
    name_marker: str
    other: TurnFormat
    transitions: Mapping[str, Mapping[str, str]]
    final: Sequence[str]

    def __post_init__(self):
        openings = [
            self.begin,
            self.name_marker,
            *(style.opening for style in self.styles),
        ]
        if len(set(openings)) < len(openings) or set(openings) & {
            style.closing for style in self.styles
        }:
            raise ValueError("every opening marker must differ from all other markers")
        for marker in self.markers:
            overlaps = (
                other.startswith(marker[i:])
                for other in self.markers
                for i in range(1, len(marker))
            )
            if (
                len(marker) < 2
                or "\\" in marker
                or any(overlaps)
                or sum(marker in other for other in self.markers) > 1
            ):
                raise ValueError(
                    f"the marker {marker!r} could not be told from text or from another marker"
                )
        referenced_states = {
            START_STATE,
            *(
                state
                for next_states in self.transitions.values()
                for state in next_states.values()
            ),
        }
        if not referenced_states <= set(self.transitions):
            raise ValueError(
                f"no transitions are given for {', '.join(sorted(referenced_states - set(self.transitions)))}"
            )

    @property
    def styles(self) -> list[TurnFormat]:
        return [*self.roles.values(), self.other]

    @property
    def markers(self) -> list[str]:
        turn_markers = (
            marker for style in self.styles for marker in (style.opening, style.closing)
        )
        return list(dict.fromkeys([self.begin, self.name_marker, *turn_markers]))

    def escaped(self, text: Column) -> Column:
        """Escape ``text`` by doubling backslashes and inserting one after the first character of each marker."""
        marker_pattern = "|".join(
            f"(?<={re.escape(marker[0])})(?={re.escape(marker[1:])})."
            for marker in self.markers
        )
        needs_escaping = text.rlike(_regex_alternation(["\\", *self.markers]))
        return F.when(
            needs_escaping, F.regexp_replace(text, rf"(?s)\\|{marker_pattern}", r"\\$0")
        ).otherwise(text)

    @staticmethod
    def unescaped(text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def state_after(self, roles: Column, start: Column) -> Column:
        """Return the state after ``roles``. A disallowed role leads to a terminal state that describes the error."""
        transition_map = F.create_map(
            *(
                item
                for state, next_states in self.transitions.items()
                for item in (F.lit(state), _map_literal(next_states))
            )
        )

        def next_state(state: Column, role: Column) -> Column:
            error_state = F.format_string("role '%s' in state '%s'", role, state)
            return F.when(
                state.isin(*self.transitions),
                F.coalesce(transition_map[state][role], error_state),
            ).otherwise(state)

        return F.aggregate(roles, start, next_state)


INSTRUCT_TEMPLATE = ChatTemplate(
    begin="<s>",
    roles={
        "system": TurnFormat("[SYSTEM]", "[/SYSTEM]"),
        "user": TurnFormat("[INST]", "[/INST]"),
        "assistant": TurnFormat("[ANSWER]", "</s>", learn_text=True),
        "tool": TurnFormat("[TOOL]", "[/TOOL]"),
    },
    name_marker="[ROLE]",
    other=TurnFormat("[TURN]", "[/TURN]"),
    transitions={
        START_STATE: {"system": "briefed", "user": "asked"},
        "briefed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked", "tool": "informed"},
        "informed": {"assistant": "answered", "tool": "informed"},
    },
    final=("answered",),
)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCT_TEMPLATE,
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Format conversations with ``template``, returning one row per ``conv_id`` and ``part``.

    Parts are numbered from 0, all but the last have ``part_turns`` turns, and concatenating them in order gives the
    conversation. ``segments`` splits the part's ``text`` into pieces, each with a ``loss`` flag. ``fault`` describes
    the first out-of-order turn in the whole conversation, or is null, and ``complete`` is true if the conversation is
    valid and ends in a final state. Invalid conversations are still formatted.

    Only ``conv_id``, ``turn``, ``role`` and ``text`` are read, in several scans. Rows are not deduplicated. They are
    ordered by turn, nulls last, with ties broken by role and text. A null text or role is treated as empty, rows with
    a null ``conv_id`` form one conversation, and empty input gives empty output.
    """
    if part_turns < 1:
        raise ValueError("a part needs at least one turn")
    # Wrapping conv_id in a struct makes the join key null-safe.
    turn_expr = "struct(turn is null as unnumbered, turn, nvl(role, '') as role, nvl(text, '') as text) as said"
    parts = _build_validated_parts(
        turns.selectExpr("struct(conv_id) as key", turn_expr), template, part_turns
    )
    begin_segment = F.array_repeat(
        _make_segment(F.lit(template.begin), False), F.expr("int(part = 0)")
    )
    segments = F.concat(
        begin_segment,
        F.flatten(
            F.transform("said", lambda turn: _build_turn_segments(turn, template))
        ),
    )
    return parts.withColumn("segments", segments).select(
        "key.conv_id",
        "part",
        F.array_join("segments.text", "").alias("text"),
        "segments",
        F.when(~F.col("state").isin(*template.transitions), F.col("state")).alias(
            "fault"
        ),
        F.col("state").isin(*template.final).alias("complete"),
    )


def parse_turns(text: Column, template: ChatTemplate = INSTRUCT_TEMPLATE) -> Column:
    """Parse formatted text into an array with the ``role`` and original ``text`` of each turn."""
    openings = _regex_alternation(style.opening for style in template.styles)
    closings = _regex_alternation(style.closing for style in template.styles)
    pattern = f"(?s)(?:{re.escape(template.name_marker)}(.*?))?({openings})(.*?)(?:{closings})"
    role_by_opening = _map_literal(
        {style.opening: role for role, style in template.roles.items()}
    )

    def parse_turn(turn: Column) -> Column:
        role_name, opening, content = (
            F.regexp_extract(turn, pattern, group) for group in (1, 2, 3)
        )
        role = F.coalesce(role_by_opening[opening], template.unescaped(role_name))
        return F.struct(role.alias("role"), template.unescaped(content).alias("text"))

    return F.transform(F.regexp_extract_all(text, F.lit(pattern), 0), parse_turn)


def extract_loss_text(
    segments: Column, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> Column:
    """Concatenate the segments that count towards the loss, without a separator, and unescape the result."""
    loss_segments = F.filter(segments, lambda segment: segment["loss"])
    return template.unescaped(F.array_join(loss_segments["text"], ""))


def _build_validated_parts(
    turns: DataFrame, template: ChatTemplate, part_turns: int
) -> DataFrame:
    """Return one row per ``key`` and ``part``, with its sorted turns (``said``) and the conversation's end ``state``."""
    sorted_turns = F.sort_array(F.collect_list("said")).alias("said")
    long_convs = materialize_with_stats(
        turns.groupBy("key").count().filter(F.col("count") > part_turns), F.max("count")
    )
    short_conv_turns = (
        lookup_join(turns, long_convs, ["key"], "said", "left_anti")
        if long_convs.count
        else turns
    )
    end_state = template.state_after(F.col("said.role"), F.lit(START_STATE))
    short_conv_parts = (
        short_conv_turns.groupBy("key")
        .agg(sorted_turns)
        .withColumns({"part": F.expr("0L"), "state": end_state})
    )
    if not long_convs.count:
        return short_conv_parts
    ranked_turns = _with_turn_rank(
        lookup_join(turns, long_convs, ["key"], "said", "left_semi")
    ).withColumn("part", F.expr(f"rank div {part_turns}"))
    end_states = _compute_end_states(
        ranked_turns, template, part_turns, longest=long_convs.totals[0]
    )
    long_conv_parts = (
        lookup_join(ranked_turns, end_states, ["key"], "part")
        .groupBy("key", "part", "state")
        .agg(sorted_turns)
    )
    return short_conv_parts.unionByName(long_conv_parts)


def _with_turn_rank(turns: DataFrame) -> DataFrame:
    """Add each turn's zero-based ``rank`` in its conversation, using a global sort and prefix sums over partitions."""
    # Break ties by input partition id, so that even duplicate rows are spread across tasks.
    sorted_turns = turns.orderBy("key", "said", F.spark_partition_id())
    indexed = sorted_turns.withColumns(
        {"run": F.spark_partition_id(), "place": F.monotonically_increasing_id()}
    )
    indexed = materialize(indexed, as_table=True)
    partition_stats = indexed.groupBy("key", "run").agg(
        F.count("*").alias("turns"), F.max("place").alias("last")
    )
    running_total = F.sum("turns").over(Window.partitionBy("key").orderBy("run"))
    rank_offsets = partition_stats.select(
        "key", "run", (running_total - 1 - F.col("last")).alias("shift")
    )
    return lookup_join(indexed, rank_offsets, ["key", "run"], "place").selectExpr(
        "key", "said", "place + shift as rank"
    )


def _compute_end_states(
    ranked_turns: DataFrame, template: ChatTemplate, part_turns: int, longest: int
) -> DataFrame:
    """Compute each conversation's end ``state`` by merging adjacent state tables until one spans ``longest`` turns."""
    states = F.lit(list(template.transitions))
    fan_in = max(part_turns, 2)
    span = part_turns

    def lookup_end_state(state: Column, end_states: Column) -> Column:
        return F.coalesce(F.map_from_arrays(states, end_states)[state], state)

    parts = ranked_turns.groupBy("key", "part").agg(
        F.expr("sort_array(collect_list(struct(rank, said.role))).role as roles")
    )
    state_tables = parts.withColumn(
        "leads",
        F.transform(states, lambda state: template.state_after(F.col("roles"), state)),
    )
    while span < longest:
        bucketed = state_tables.selectExpr(
            "key", f"part div {fan_in} as part", "struct(part, leads) as report"
        )
        merged = bucketed.groupBy("key", "part").agg(
            F.expr("sort_array(collect_list(report)).leads as steps")
        )
        state_tables = merged.withColumn(
            "leads",
            F.transform(
                states, lambda state: F.aggregate("steps", state, lookup_end_state)
            ),
        )
        span *= fan_in
    return state_tables.select(
        "key", lookup_end_state(F.lit(START_STATE), F.col("leads")).alias("state")
    )


def _build_turn_segments(turn: Column, template: ChatTemplate) -> Column:
    def render(style: TurnFormat, *prefix: Column) -> Column:
        return F.array(
            _make_segment(F.concat(*prefix, F.lit(style.opening)), False),
            _make_segment(template.escaped(turn["text"]), style.learn_text),
            _make_segment(F.lit(style.closing), style.learn_closing),
        )

    role_cases = (
        F.when(turn["role"] == role, render(style))
        for role, style in template.roles.items()
    )
    return F.coalesce(
        *role_cases,
        render(
            template.other, F.lit(template.name_marker), template.escaped(turn["role"])
        ),
    )


def _make_segment(text: Column, loss: bool) -> Column:
    return F.struct(text.alias("text"), F.lit(loss).alias("loss"))


def _map_literal(entries: Mapping[str, str]) -> Column:
    return F.create_map(
        *(F.lit(item) for entry in entries.items() for item in entry)
    ).cast("map<string, string>")


def _regex_alternation(strings: Iterable[str]) -> str:
    return "|".join(map(re.escape, strings))
