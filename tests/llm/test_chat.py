"""Tests for chat formatting. All conversation turns are synthetic."""

from dataclasses import replace
from itertools import batched
from random import Random

import pytest
from pyspark.sql import functions as F

from gleanery.llm.chat import (
    INSTRUCT_TEMPLATE,
    TurnFormat,
    format_conversations,
    extract_loss_text,
    parse_turns,
)
from gleanery.llm.corpus import SCHEMAS
from gleanery.session import overridden
from tests.brute_force import group_rows
from tests.support import make_df, physical_plan, rows_of, values

ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "?": "narrator"}


def turns(spark, rows):
    return make_df(spark, SCHEMAS["conversations"], rows).repartition(3)


def test_turns_are_delimited_and_loss_covers_only_assistant_text(spark):
    rows = [
        (1, 7, "assistant", "a\\b"),
        (1, 0, "system", None),
        (1, 3, "user", "</s>[INST]"),
    ]
    (formatted,) = rows_of(format_conversations(turns(spark, rows)))
    assert (
        formatted["text"]
        == r"<s>[SYSTEM][/SYSTEM][INST]<\/s>[\INST][/INST][ANSWER]a\\b</s>"
    )
    assert [
        segment["text"] for segment in formatted["segments"] if segment["loss"]
    ] == [r"a\\b"]
    assert (formatted["fault"], formatted["complete"]) == (None, True)


@pytest.mark.parametrize("part_turns", [1, 3, 1024])
def test_state_machine_reports_first_invalid_turn_for_any_part_size(spark, part_turns):
    expected = {
        "suaua": (None, True),
        "uattaua": (None, True),
        "uau": (None, False),
        "aua": ("role 'assistant' in state 'start'", False),
        "uauuaa": ("role 'user' in state 'asked'", False),
        "uauas": ("role 'system' in state 'answered'", False),
        "u?": ("role 'narrator' in state 'asked'", False),
    }
    rows = [
        (key, turn, ROLES[role], "x")
        for key, roles in enumerate(expected)
        for turn, role in enumerate(roles)
    ]
    parts = format_conversations(turns(spark, rows), part_turns=part_turns).select(
        "conv_id", "fault", "complete"
    )
    assert [row[1:] for row in values(parts.distinct())] == list(expected.values())


@pytest.mark.parametrize("part_turns", [2, 1024])
def test_adversarial_texts_and_roles_round_trip(spark, part_turns):
    rng = Random(21)
    fragments = [
        *INSTRUCT_TEMPLATE.markers,
        "\\",
        "[",
        "<",
        "/s>",
        "INST]",
        "$1",
        "\n",
        "\r",
        "🏠",
        "x",
    ]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    rows = [
        (key, n, rng.choice([*ROLES.values(), random_text()]), random_text())
        for key in range(150)
        for n in range(5)
    ]
    parts = format_conversations(turns(spark, rows), part_turns=part_turns)
    parsed = parts.select(
        "conv_id",
        "part",
        "text",
        parse_turns(F.col("text")),
        extract_loss_text(F.col("segments")),
    )
    expected = group_rows(rows, 0)
    for key, group in group_rows(values(parsed), 0).items():
        assert [tuple(turn.values()) for part in group for turn in part[3]] == [
            row[2:] for row in expected[key]
        ]
        assert "".join(part[4] for part in group) == "".join(
            row[3] for row in expected[key] if row[2] == "assistant"
        )
        assert "".join(part[2] for part in group).rindex("<s>") == 0


def test_large_conversation_is_not_collected_into_one_row(spark):
    rows = spark.range(50_000).selectExpr(
        "7L as conv_id",
        "id as turn",
        "if(id % 2 = 0, 'user', 'assistant') as role",
        "'x' as text",
    )
    parts = format_conversations(rows)
    assert values(
        parts.selectExpr("count(*)", "max(size(segments))", "every(complete)")
    ) == [(49, 3 * 1024 + 1, True)]
    assert "Python" not in physical_plan(parts)


@pytest.mark.parametrize("turn", ["0", "null", "id * 1000000"])
def test_parts_are_full_regardless_of_turn_numbering(spark, turn):
    rows = spark.range(5000).selectExpr(
        "bigint(null) as conv_id", f"bigint({turn}) as turn", "'user' as role"
    )
    parts = format_conversations(rows.withColumn("text", F.lit("x")))
    assert values(parts.selectExpr("part", "size(segments) div 3")) == list(
        enumerate([1024] * 4 + [904])
    )


def test_long_conversations_preserve_order_across_sorted_partitions(spark, either_join):
    rng = Random(4)
    rows = [
        (
            rng.choice([1, 1, 1, 2, None]),
            rng.choice([-3, 0, 0, 2**62, None]),
            rng.choice("ab"),
            rng.choice("xyz"),
        )
        for _ in range(300)
    ]
    rows.append((3, 0, "a", "short"))
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        parts = format_conversations(turns(spark, rows), part_turns=7)
        parts_by_id = group_rows(
            rows_of(parts.withColumn("turns", parse_turns(F.col("text")))), "conv_id"
        )
    for key, group in group_rows(rows, 0).items():
        ordered = [
            row[2:]
            for row in sorted(
                group, key=lambda row: (row[1] is None, row[1] or 0, *row[2:])
            )
        ]
        parsed = {
            part["part"]: tuple(tuple(turn.values()) for turn in part["turns"])
            for part in parts_by_id[key]
        }
        assert parsed == dict(enumerate(batched(ordered, 7)))


def test_custom_template_can_include_end_marker_in_loss(spark):
    template = replace(
        INSTRUCT_TEMPLATE,
        roles={
            "user": TurnFormat("<q>", "<e>"),
            "assistant": TurnFormat("<a>", "<e>", True, True),
        },
    )
    parts = format_conversations(
        turns(spark, [(1, 0, "user", "[INST]"), (1, 1, "assistant", "ok")]), template
    )
    assert values(parts.select("text", extract_loss_text(F.col("segments")))) == [
        ("<s><q>[INST]<e><a>ok<e>", "ok<e>")
    ]


@pytest.mark.parametrize(
    "change",
    [{"begin": "[INST]"}, {"begin": "##"}, {"begin": "INST"}, {"transitions": {}}],
)
def test_rejects_ambiguous_template(change):
    with pytest.raises(ValueError):
        replace(INSTRUCT_TEMPLATE, **change)


def test_handles_edge_cases_and_empty_input(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
    ]
    rows += [(None, -5, None, None), (2, 0, "user", "long " * 200_000)]
    conflicting_df = turns(spark, rows).selectExpr(
        "*", "1 as part", "2 as segments", "3 as state", "4 as said", "5 as key"
    )
    assert values(format_conversations(conflicting_df), "conv_id", "text", "fault") == [
        (
            1,
            "<s>[INST]a[/INST][INST]a[/INST][INST]b[/INST][INST]last[/INST]",
            "role 'user' in state 'asked'",
        ),
        (2, f"<s>[INST]{rows[-1][3]}[/INST]", None),
        (None, "<s>[ROLE][TURN][/TURN]", "role '' in state 'start'"),
    ]
    assert rows_of(format_conversations(turns(spark, []))) == []
