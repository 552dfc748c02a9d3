"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kithgraph.llm.pii import (
    find_personal_data,
    redact_personal_data,
    redact_text,
    find_pii_spans,
)
from tests.llm import brute_force
from tests.llm.corpora import create_documents_df, sort_rows, make_edge_case_rows

PII_FRAGMENTS = [
    *"a_@.-+( )é0",
    *["x.org", "255", "256", "10.0.0.1", "4111 1111 1111 1111", "+1 (202) 555-0143"],
    *[" dot ", "two"],
]


@settings(max_examples=500)
@given(st.lists(st.sampled_from(PII_FRAGMENTS), max_size=14).map("".join))
def test_unobfuscated_spans_are_leftmost_valid_matches(text):
    plain_spans = [span[:3] for span in find_pii_spans(text) if not span.disguised]
    assert plain_spans == brute_force.find_plain_identifiers(text)


@pytest.mark.parametrize(
    ("kind", "disguise"),
    [
        ("email", "ada [at] example [dot] com"),
        ("email", "ada(AT)mail{.}example.org"),
        ("email", "ada dot byron at mail dot example dot com"),
        ("email", "ａｄａ＠ｅｘａｍｐｌｅ．ｃｏｍ"),
        ("email", "аda@exаmple.cоm"),
        ("email", "ada\u200b@\u200bexample.com"),
        ("email", "&#97;da&#x40;example&period;co&#109;"),
        ("email", "ada%40example%2Ecom"),
        ("email", "ada_at_example_dot_com"),
        ("ip", "one nine two dot zero dot two dot one"),
        ("ip", "192[.]0[.]2[.]١٧"),
        ("card", "four one one one 1111-1111-111 one"),
        ("card", "𝟒𝟏𝟏𝟏\xa0𝟏𝟏𝟏𝟏\xa0𝟏𝟏𝟏𝟏\xa0𝟏𝟏𝟏𝟏"),
        ("phone", "plus one (202) Five-Five-Five zero one four three"),
        ("phone", "plus one two oh two triple five oh one double four"),
        ("phone", "+49 drei null eins zwei drei vier fünf sechs"),
        ("phone", "plus trois trois un zéro deux trois quatre cinq six sept"),
        ("card", "cuatro uno uno uno 1111 1111 Uno-uno-uno-uno"),
    ],
)
def test_obfuscated_spans_map_to_original_offsets(kind, disguise):
    text = f"😀 one\u200b two [dot] x, {disguise}; nine (at) é: {disguise}"
    actual = [
        (span.kind, text[span.start : span.end], span.disguised)
        for span in find_pii_spans(text)
    ]
    assert actual == [(kind, disguise, True)] * 2


def test_ordinary_prose_has_no_false_positives():
    assert not find_pii_spans(
        "Look at example.com at one, or at the dot on someone's i. Two plus 2."
    )
    assert not find_pii_spans(
        "Oh, +4 155 501 un sept, 50%40 of created_at_utc.csv &#0; &#999999;."
    )


def test_overlapping_plain_and_obfuscated_matches_are_both_reported():
    text = "to jоhn@example.com!"
    assert find_pii_spans(text) == [("email", 3, 19, True), ("email", 5, 19, False)]
    assert redact_text(text) == "to [EMAIL]!"


@pytest.mark.parametrize(
    "filler", ["a", "9", "9.", "+ ", " at a", "@a", "dos ", "double ", "&#46;"]
)
def test_long_repetitive_prefix_does_not_hang_or_hide_later_matches(filler):
    text = f"{filler * 100_000}, ada@example.com"
    assert find_pii_spans(text)[-1] == ("email", len(text) - 15, len(text), False)


@pytest.mark.side_by_side
def test_detects_and_redacts_pii_per_row(spark):
    rows = [*make_edge_case_rows(), *[(5, "é 192.0.2.1", None, None)] * 2]
    docs_df = create_documents_df(spark, rows)
    span_rows = find_personal_data(docs_df).select("doc_id", "spans.start").collect()
    assert sort_rows(span_rows) == sort_rows(
        (row[0], [2] if row[0] == 5 else []) for row in rows
    )
    expected_df = create_documents_df(
        spark, [*make_edge_case_rows(), *[(5, "é [IP]", None, None)] * 2]
    )
    assert sort_rows(redact_personal_data(docs_df).collect()) == sort_rows(
        expected_df.collect()
    )
