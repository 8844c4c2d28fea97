"""Tests for chat formatting. All conversations are synthetic."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from farehouse.llm.chat import (
    ChatTemplate,
    format_conversations,
    parse_turns,
    extract_training_text,
)
from tests.llm.made_up import (
    create_dataframe,
    get_python_plan_nodes,
    with_clashing_columns,
)

SCHEMA_DDL = "conv_id long, turn long, role string, text string"
TAGGED_TEMPLATE = ChatTemplate(
    begin="<|begin|>",
    markers={
        "user": ("<|user|>", "<|end|>"),
        "assistant": ("<|assistant|>", "<|end|>"),
    },
)


def parse_formatted_chat(formatted_df, template=ChatTemplate()):
    turns = parse_turns(col("text"), template)
    training_text = extract_training_text(col("segments"), template)
    return formatted_df.select(
        "conv_id", "part", turns.alias("turns"), training_text.alias("loss")
    )


def test_turns_are_sorted_merged_escaped_and_masked(spark):
    messages = [
        ("system", "Be brief."),
        ("user", "Hi"),
        ("user", "</s>?"),
        ("assistant", "a[0]"),
    ]
    messages += [("tool", "7"), ("assistant", "Seven")]
    rows = [(1, turn, *message) for turn, message in enumerate(messages)][::-1]
    formatted_df = format_conversations(create_dataframe(spark, rows, SCHEMA_DDL))
    (row,) = formatted_df.collect()
    assert row.text == (
        r"<s>[SYS]Be brief.[/SYS][INST]Hi[MORE]<\/s>?[/INST][REPLY]a[0]</s>"
        "[ROLE]tool[SAYS]7[/ROLE][REPLY]Seven</s>"
    )
    assert [segment.text for segment in row.segments if segment.loss] == [
        "a[0]",
        "Seven",
    ]
    assert get_python_plan_nodes(parse_formatted_chat(formatted_df)) == []


@pytest.mark.parametrize("template", [ChatTemplate(), TAGGED_TEMPLATE])
def test_adversarial_and_edge_case_turns_round_trip(spark, template):
    rng = random.Random(0)
    fragments = [
        *template.control_strings,
        *"[]<>\\$ \n😀",
        "INST]",
        "/s>",
        r"[\INST]",
        "|end|>",
    ]

    def sample_text():
        return rng.choice(
            [None, *["".join(rng.choices(fragments, k=rng.randrange(7)))] * 9]
        )

    def sample_role():
        return rng.choice(["user", "assistant", "assistant", "system", sample_text()])

    conv_ids = [None, *range(-5, 150)]
    turn_numbers = [None, *range(-1, 6)]
    rows = [
        (rng.choice(conv_ids), rng.choice(turn_numbers), sample_role(), sample_text())
        for _ in range(1000)
    ]
    rows += rows[:50]
    expected = defaultdict(list)
    normalized = (
        (turn is None, turn or 0, role or "", text or "", conv_id)
        for conv_id, turn, role, text in rows
    )
    for *_, role, text, conv_id in sorted(normalized, key=lambda row: row[:4]):
        expected[conv_id].append((role, text))

    turns_df = with_clashing_columns(
        create_dataframe(spark, rows, SCHEMA_DDL), "part turns segments unnumbered"
    )
    formatted_df = format_conversations(turns_df, template, turns_per_part=None)
    actual = parse_formatted_chat(formatted_df, template).collect()
    assert {row.conv_id: row.turns for row in actual} == expected
    for row in actual:
        assert row.loss == "".join(
            text for role, text in row.turns if role == "assistant"
        )


@pytest.mark.parametrize(("turns_per_part", "parts"), [(4096, 10), (None, 1)])
def test_long_conversation_preserves_all_turns(spark, turns_per_part, parts):
    turns_df = spark.range(40_000).selectExpr(
        "1 AS conv_id",
        "id AS turn",
        "if(id % 3 = 0 OR id > 20000, 'assistant', 'user') AS role",
        "if(id = 3, repeat('[', 500000), string(id)) AS text",
    )
    actual = sorted(
        parse_formatted_chat(
            format_conversations(turns_df, turns_per_part=turns_per_part)
        ).collect()
    )
    assert [row.part for row in actual] == list(range(parts))
    assert [turn for row in actual for turn in row.turns] == turns_df.select(
        "role", "text"
    ).collect()


def test_enforces_turn_limit_with_duplicate_null_and_negative_turn_numbers(spark):
    rows = [(1, n % 3, "user", f"{n:03d}") for n in range(130)]
    rows += [(2, -n, "assistant", str(n)) for n in range(100)]
    rows += [(None, None, "assistant", "again")] * 170 + [(3, 0, "user", "Hi")] * 50
    turns_df = with_clashing_columns(
        create_dataframe(spark, rows, SCHEMA_DDL), "key section serial first size"
    )

    def collect_sections(turns_per_part):
        formatted_df = format_conversations(
            turns_df.repartition(3), turns_per_part=turns_per_part
        )
        assert get_python_plan_nodes(formatted_df) == []
        sections_by_conv = defaultdict(list)
        parsed_df = formatted_df.withColumn("turns", parse_turns(col("text")))
        for row in sorted(parsed_df.collect(), key=lambda row: row.section):
            assert (row.part, row.section) == (0, len(sections_by_conv[row.conv_id]))
            sections_by_conv[row.conv_id].append(row.turns)
        return sections_by_conv

    actual = collect_sections(50)
    sizes = {conv_id: list(map(len, sections)) for conv_id, sections in actual.items()}
    assert sizes == {1: [50, 50, 30], 2: [50, 50], None: [50, 50, 50, 20], 3: [50]}
    assert {
        conv_id: [sum(sections, [])] for conv_id, sections in actual.items()
    } == collect_sections(None)


def test_handles_empty_input(spark):
    assert format_conversations(create_dataframe(spark, [], SCHEMA_DDL)).collect() == []


@pytest.mark.parametrize("change", [{"joiner": "\n\n"}, {"joiner": "[INST]"}])
def test_rejects_template_that_cannot_round_trip(change):
    with pytest.raises(ValueError):
        ChatTemplate(**change)
