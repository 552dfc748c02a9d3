"""Rendering conversations with a chat template, so that they can always be read back.

The template is also a grammar. Each turn is rendered, parsed again and compared with its source.
If the two differ, the turn is escaped more strongly, until they are identical. A text that holds no
conflict is left exactly as it is. All of this is built-in SQL; no row passes through Python.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    inline,
    isnull,
    length,
    lit,
    raise_error,
    regexp_extract_all,
    replace,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from kithgraph.operators.ordered import split_into_parts

TRAINED_ROLE = "assistant"

# Nothing; the first character of each control string; also whatever looks like an escape.
_ESCAPE_LEVELS = range(3)


def _default_markers() -> dict[str, tuple[str, str]]:
    return {
        "system": ("[SYS]", "[/SYS]"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("", "</s>"),
    }


@dataclass(frozen=True)
class ChatTemplate:
    """A conversation is `begin` and its turns. A turn is its text between its role's `markers`.

    Any other role is spelled out, with the three `other` markers around the role and the text. The
    closing marker tells the role, so an opening one may be empty.
    """

    begin: str = "<s>"
    markers: Mapping[str, tuple[str, str]] = field(default_factory=_default_markers)
    other: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/ROLE]")

    def __post_init__(self) -> None:
        closers = [*(closer for _, closer in self.markers.values()), self.other[2]]
        nested = any(a != b and a in b for a in self.controls for b in self.controls)
        if nested or "" in closers or len(set(closers)) < len(closers):
            raise ValueError(
                "each role needs its own closing marker, and none may hold another"
            )
        if any(control[0] in "&#;0123456789" for control in self.controls):
            raise ValueError(
                "no marker may begin with a character that escapes are made of"
            )

    @property
    def controls(self) -> list[str]:
        """The strings that may not appear inside a text."""
        listed = [
            self.begin,
            *self.other,
            *(m for pair in self.markers.values() for m in pair),
        ]
        return sorted(set(listed) - {""})

    def render(self, role: Column, text: Column, level: int) -> Column:
        """One turn, escaped at the given level."""
        opener, between, closer = map(lit, self.other)
        text = self._escape(text, level)
        rendered = concat(opener, self._escape(role, level), between, text, closer)
        for name, (opener, closer) in self.markers.items():
            known = concat(lit(opener), text, lit(closer))
            rendered = when(role == name, known).otherwise(rendered)
        return rendered

    def parse(self, conversation: Column) -> Column:
        """The `role` and `text` of each turn, up to the first that breaks the grammar.

        Every match begins where the last one ended, and a text is never read twice.
        """
        leads = re.escape(self._leads)
        controls = "|".join(map(re.escape, self.controls))
        content = rf"(?:[^{leads}]++|(?!{controls})[{leads}])*+"
        rules = [*self.markers.values(), self.other]
        turn = "|".join(content.join(map(re.escape, markers)) for markers in rules)
        body = substr(conversation, lit(len(self.begin) + 1))
        turns = transform(
            regexp_extract_all(body, lit(rf"\G(?:{turn})"), 0), self._read_turn
        )
        return when(conversation.startswith(self.begin), turns)

    def unescape(self, text: Column) -> Column:
        for character in [*self._leads, "&"]:
            text = replace(text, lit(_html_entity(character)), lit(character))
        return text

    @property
    def _leads(self) -> str:
        return "".join(sorted({control[0] for control in self.controls}))

    def _escape(self, text: Column, level: int) -> Column:
        for conflict in [[], self.controls, ["&#", *self.controls]][level]:
            text = replace(
                text, lit(conflict), lit(_html_entity(conflict[0]) + conflict[1:])
            )
        return text

    def _read_turn(self, turn: Column) -> Column:
        def inside(opener: str, closer: str) -> Column:
            return substr(
                turn, lit(len(opener) + 1), length(turn) - len(opener + closer)
            )

        def pair(role: Column, text: Column) -> Column:
            return struct(role.alias("role"), self.unescape(text).alias("text"))

        opener, between, closer = self.other
        role, text = (
            substring_index(inside(opener, closer), between, side) for side in (1, -1)
        )
        read = pair(self.unescape(role), text)
        for name, (opener, closer) in self.markers.items():
            known = pair(lit(name), inside(opener, closer))
            read = when(turn.endswith(closer), known).otherwise(read)
        return read


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    turns_per_part: int = 1024,
) -> DataFrame:
    """Render rows of `conv_id`, `turn`, `role` and `text` as one training text per conversation.

    The result has `conv_id`, `part`, `n_parts`, `text`, the number of turns that needed escapes as
    `n_escaped`, and the `loss_spans`: the code points `start:end` of each assistant text. A longer
    conversation than `turns_per_part` comes in parts, from 0, that are made in separate tasks.

    A null role or text is empty. Turns go by `turn` with null last, then by role and text. Each
    repeated row is a turn, and the rows without a `conv_id` are one conversation.
    """
    turns = turns.selectExpr(
        "conv_id",
        "turn",
        "ifnull(string(role), '') AS role",
        "ifnull(string(text), '') AS text",
    ).withColumns({"unnumbered": isnull("turn"), "conversation": struct("conv_id")})
    order = ["unnumbered", "turn", "role", "text"]
    return (
        split_into_parts(turns, ["conversation"], order, turns_per_part)
        .withColumn("level", _min_escape_level(template, col("role"), col("text")))
        .groupBy("conv_id", "part", "n_parts")
        .agg(sort_array(collect_list(struct(*order, "level"))).alias("turns"))
        .select(
            "conv_id",
            "part",
            "n_parts",
            inline(array(_render_example(template, col("turns")))),
        )
    )


def parse_examples(
    examples: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Add the `turns` that each formatted `text` parses to, and the `loss_text` under its mask."""

    def masked(span: Column) -> Column:
        return template.unescape(
            substr("text", span["start"] + 1, span["end"] - span["start"])
        )

    return examples.withColumns(
        {
            "turns": template.parse(col("text")),
            "loss_text": array_join(transform("loss_spans", masked), ""),
        }
    )


def conversation_digests(
    examples: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Counts and SHA-256 digests of what `read_back` finds, one row per conversation.

    SHA-256 cannot be built from pieces, so here the parts of a long conversation do come together.
    """
    lines = transform("turns", lambda t: concat_ws("\n", t["role"], t["text"], lit("")))
    parts = parse_examples(examples, template).select(
        "conv_id",
        "part",
        "n_parts",
        size("turns").cast("long").alias("n_turns"),
        array_join(lines, "").alias("transcript"),
        "loss_text",
        length("text").cast("long").alias("formatted_chars"),
    )
    joined = (
        parts.where("n_parts > 1")
        .groupBy("conv_id")
        .agg(
            *[F.sum(name).alias(name) for name in ("n_turns", "formatted_chars")],
            *[
                expr(f"listagg({name}) WITHIN GROUP (ORDER BY part) AS {name}")
                for name in ("transcript", "loss_text")
            ],
        )
    )
    return (
        parts.where("n_parts = 1")
        .select(joined.columns)
        .union(joined)
        .selectExpr(
            "conv_id",
            "n_turns",
            "sha2(transcript, 256) AS turns_sha256",
            "bigint(length(loss_text)) AS loss_chars",
            "sha2(loss_text, 256) AS loss_sha256",
            "formatted_chars",
        )
    )


def _min_escape_level(template: ChatTemplate, role: Column, text: Column) -> Column:
    """The first level at which the turn is parsed back as it was. Later ones are not tried."""
    source = array(struct(role.alias("role"), text.alias("text")))

    def survives(level: int) -> Column:
        rendered = concat(lit(template.begin), template.render(role, text, level))
        return template.parse(rendered) == source

    return coalesce(*[when(survives(level), level) for level in _ESCAPE_LEVELS])


def _render_example(template: ChatTemplate, turns: Column) -> Column:
    """Render sorted turns at their levels. The whole must pass the round trip too, or it fails."""

    def render(turn: Column) -> Column:
        return coalesce(
            *[
                when(
                    turn["level"] == level,
                    template.render(turn["role"], turn["text"], level),
                )
                for level in _ESCAPE_LEVELS
            ]
        )

    def checked(text: Column) -> Column:
        source = transform(turns, lambda t: struct(t["role"], t["text"]))
        failure = raise_error(
            "a rendered conversation does not parse back to its turns"
        )
        identical = template.parse(text) == source.cast(
            "array<struct<role: string, text: string>>"
        )
        return when(identical, text).otherwise(failure)

    def assemble(rendered: Column) -> Column:
        text = concat(lit(template.begin), array_join(rendered, ""))
        return struct(
            _let(text, checked).alias("text"),
            size(F.filter(turns, lambda turn: turn["level"] > 0)).alias("n_escaped"),
            _loss_spans(template, turns, rendered).alias("loss_spans"),
        )

    return _let(transform(turns, render), assemble)


def _loss_spans(template: ChatTemplate, turns: Column, rendered: Column) -> Column:
    spelled_out = (
        template.other[0] + TRAINED_ROLE + template.other[1],
        template.other[2],
    )
    opener, closer = template.markers.get(TRAINED_ROLE, spelled_out)

    def advance(so_far: Column, number: Column) -> Column:
        start = so_far["end"]
        end = so_far["end"] + length(rendered[number])
        span = struct(
            (start + len(opener)).alias("start"), (end - len(closer)).alias("end")
        )
        trained = turns[number]["role"] == TRAINED_ROLE
        spans = when(trained, concat(so_far["spans"], array(span))).otherwise(
            so_far["spans"]
        )
        return struct(end.alias("end"), spans.alias("spans"))

    no_spans = array().cast("array<struct<start: int, end: int>>")
    begun = struct(lit(len(template.begin)).alias("end"), no_spans.alias("spans"))
    return aggregate(sequence(lit(0), size(turns) - 1), begun, advance)["spans"]


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Compute `value` once, however often `use` refers to it."""
    return transform(array(value), use)[0]


def _html_entity(character: str) -> str:
    return f"&#{ord(character)};"
