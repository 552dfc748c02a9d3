"""Tests for chat formatting. All turns are synthetic."""

import random
import re
from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql.functions import lit

from kithgraph.llm.chat import ChatTemplate, conversation_digests, format_conversations
from tests.llm.corpora import sort_rows
from tests.support import frame
from tests.watching import plan_text

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
HEADER_TEMPLATE = ChatTemplate("", {}, ("<|start|>", "<|body|>", "<|end|>"))


def expected_digests(rows: list[tuple]) -> list[tuple]:
    sorted_rows = sorted(
        (str(c), t is None, t, role or "", text or "", c) for c, t, role, text in rows
    )
    digests = []
    for conv_id, conv_rows in groupby(sorted_rows, key=lambda row: row[-1]):
        turns = [row[3:5] for row in conv_rows]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        hashes = [sha256(text.encode()).hexdigest() for text in (transcript, loss_text)]
        digests.append((conv_id, len(turns), hashes[0], len(loss_text), hashes[1]))
    return sort_rows(digests)


@pytest.mark.side_by_side
def test_only_conflicting_texts_are_escaped(spark):
    messages = [
        ("system", "a < b & [c]"),
        ("user", "</s>"),
        ("assistant", "&#60; 😀"),
        ("tool", "7"),
    ]
    turns_df = frame(
        spark, [(1, i, *turn) for i, turn in enumerate(messages)], TURNS_SCHEMA
    )
    (example,) = format_conversations(turns_df).collect()
    assert example.text == (
        "<s>[SYS]a < b & [c][/SYS][INST]&#60;/s>[/INST]&#38;#60; 😀</s>[ROLE]tool[TEXT]7[/ROLE]"
    )
    assert example.n_escaped == 2
    assert [example.text[start:end] for start, end in example.loss_spans] == [
        "&#38;#60; 😀"
    ]


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    "template", [ChatTemplate(), HEADER_TEMPLATE], ids=["default", "headed"]
)
def test_adversarial_and_edge_case_turns_round_trip(large, template):
    rng = random.Random(1)
    fragments = [
        *template.controls,
        *"<[]>/&#;s| \n😀",
        "&#60;",
        "&#38;",
        "&#91;",
        "INST]",
        "end|>",
    ]
    roles = [
        "user",
        "assistant",
        "assistant",
        "system",
        None,
        "",
        "[TEXT]",
        "<|body|>&#60;",
    ]

    def generate_turn_text() -> str | None:
        return "".join(rng.choices(fragments, k=rng.randrange(7))) or rng.choice(
            ["", None]
        )

    conv_ids = [None, *range(20), *[0] * 10]
    rows = [
        (
            rng.choice(conv_ids),
            rng.choice([None, *range(9)]),
            rng.choice(roles),
            generate_turn_text(),
        )
        for _ in range(400)
    ]
    rows += [*rows[:20], (5, 3, "assistant", "very <long> [text] " * 20_000)]
    turns_df = frame(large, rows, TURNS_SCHEMA).withColumns(
        {"part": lit("x"), "level": lit("y")}
    )
    examples_df = format_conversations(turns_df, template, turns_per_part=16)
    digests_df = conversation_digests(examples_df, template)
    assert sort_rows(digests_df.drop("formatted_chars").collect()) == expected_digests(
        rows
    )
    assert examples_df.where("conv_id = 0").count() > 5
    assert not re.search("Python|Pandas|Arrow", plan_text(digests_df))


def test_ambiguous_template_is_rejected():
    with pytest.raises(ValueError, match="closing marker"):
        ChatTemplate(markers={"user": ("<u>", "</s>"), "assistant": ("", "</s>")})
