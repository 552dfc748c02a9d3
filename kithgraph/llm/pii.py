"""Detect and redact PII, including obfuscated PII, with exact offsets into the source text.

A chain of transducers normalizes the text: HTML and URL escapes are decoded, invisible characters
are removed, homoglyphs are mapped to ASCII, spelled-out digits become digits, and "at" and "dot"
become symbols. Each transducer logs its edits. The detectors run on both the source and the
normalized text, and matches in the normalized text are mapped back through the edit logs.
"""

from __future__ import annotations

import html
import re
import string
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import groupby, pairwise
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from kithgraph.llm.tasks import ship_package

PII_KINDS = ("email", "ip", "card", "phone")

_SPANS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, disguised: boolean>>"
)
_SPAN_FIELDS = {
    "kind": pa.string(),
    "start": pa.int64(),
    "end": pa.int64(),
    "disguised": pa.bool_(),
}


class Span(NamedTuple):
    """A PII match at code points `start:end` of the source text."""

    kind: str
    start: int
    end: int
    disguised: bool = False


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add a `spans` column of the emails, IPv4 addresses, card and phone numbers in `text`.

    Spans are sorted by start and then by kind. Those found only after normalization are marked
    `disguised`; they never replace a span found in the source text, so spans may overlap. Each row
    is processed independently, in time linear in its length. Null or empty text yields an empty
    list.
    """
    ship_package(docs.sparkSession)

    @arrow_udf(_SPANS_SCHEMA)
    def find_spans(texts: pa.Array) -> pa.Array:
        spans = [find_pii_spans(text.as_py() or "") for text in texts]
        return pa.array(spans, pa.list_(pa.struct(_SPAN_FIELDS)))

    return docs.withColumn("spans", find_spans("text"))


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Replace each PII span in `text` with a tag such as `[EMAIL]`. Null text stays null."""
    ship_package(docs.sparkSession)

    @arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        return pa.array(
            [text and redact_text(text) for text in texts.to_pylist()], pa.string()
        )

    return docs.withColumn("text", redact("text"))


def find_pii_spans(text: str) -> list[Span]:
    """Return the sorted PII spans in a single text."""
    spans = set(_detect_spans(text))
    normalized, edit_logs = text, []
    for transducer in TRANSDUCERS:
        normalized, edits = transducer.rewrite(normalized)
        edit_logs.append(edits)
    if normalized != text:
        for kind, start, end, _ in _detect_spans(normalized):
            for edits in reversed(edit_logs):
                start = _source_range(edits, start)[0]
                end = _source_range(edits, end - 1)[1]
            if Span(kind, start, end) not in spans:
                spans.add(Span(kind, start, end, disguised=True))
    return sorted(
        spans, key=lambda span: (span.start, PII_KINDS.index(span.kind), span.end)
    )


def redact_text(text: str) -> str:
    """Replace each run of overlapping PII spans with a single tag."""
    parts, last_end = [], 0
    for span in find_pii_spans(text):
        if span.start >= last_end:
            parts += [text[last_end : span.start], f"[{span.kind.upper()}]"]
        last_end = max(last_end, span.end)
    return "".join([*parts, text[last_end:]])


class Edit(NamedTuple):
    """Maps the output range `start:end` to the input range `source_start:source_end`."""

    start: int
    end: int
    source_start: int
    source_end: int


@dataclass(frozen=True)
class Transducer:
    """Rewrites the matches of a pattern and logs the replacements that change the text length."""

    pattern: re.Pattern
    output: Callable[[re.Match], str]

    def rewrite(self, text: str) -> tuple[str, list[Edit]]:
        edits: list[Edit] = []

        def replace(match: re.Match) -> str:
            replacement = self.output(match)
            if len(replacement) != len(match[0]):
                start = match.start() + (
                    edits[-1].end - edits[-1].source_end if edits else 0
                )
                edits.append(Edit(start, start + len(replacement), *match.span()))
            return replacement

        return self.pattern.sub(replace, text), edits


def _source_range(edits: list[Edit], position: int) -> tuple[int, int]:
    """Return the input range that produced the output character at `position`."""
    num_preceding = bisect_right(edits, position, key=lambda edit: edit.start)
    if num_preceding:
        edit = edits[num_preceding - 1]
        if position < edit.end:
            return edit.source_start, edit.source_end
        position += edit.source_end - edit.end
    return position, position + 1


# Cyrillic and Greek letters and Unicode punctuation, mapped to their ASCII lookalikes.
_HOMOGLYPHS = {
    **dict(zip("авекмнорстухѕіј", "abekmhopctyxsij", strict=True)),
    **dict(zip("АВЕКМНОРСТУХЅІЈ", "ABEKMHOPCTYXSIJ", strict=True)),
    **dict(zip("αικνορυ", "aikvopu", strict=True)),
    **dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "ABEZHIKMNOPTYX", strict=True)),
    **dict(zip("‐‑‒–−。", "-----.", strict=True)),
}
# English digit names, indexed by value.
_DIGIT_NAMES = (
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
)
# German, French and Spanish digit names. Many are also common words, so they only match in a run.
_FOREIGN_DIGIT_NAMES = (
    ("null", "eins", "zwei", "drei", "vier", "fünf", "sechs", "sieben", "acht", "neun"),
    ("zéro", "un", "deux", "trois", "quatre", "cinq", "six", "sept", "huit", "neuf"),
    ("cero", "uno", "dos", "tres", "cuatro", "cinco", "seis", "siete", "ocho", "nueve"),
)
# Words that repeat the next digit, as in "double five".
_DIGIT_MULTIPLIERS = {"double": 2, "triple": 3}
# Common email TLDs. A bare "at" is treated as obfuscation only before a domain ending in one.
_TOP_LEVEL_DOMAINS = (
    "com|org|net|edu|gov|info|biz|io|co|me|eu|us|uk|ca|au|de|fr|es|nl|ru|br|jp|cn"
)


def _build_alternation(words: Iterable[str]) -> str:
    """Build a case-insensitive regex for `words`, grouped by first letter to fail fast."""
    groups = groupby(sorted(words), key=lambda word: word[0])
    suffixes = {
        first + first.upper(): "|".join(word[1:] for word in group)
        for first, group in groups
    }
    branches = "|".join(
        f"[{first}](?ai:{suffix})" for first, suffix in suffixes.items()
    )
    return f"(?=[{''.join(suffixes)}])(?:{branches})"


_DIGIT_NAME = _build_alternation(_DIGIT_NAMES)
_WORD_TO_DIGIT = {"oh": "0"} | {
    name: str(digit)
    for names in (_DIGIT_NAMES, *_FOREIGN_DIGIT_NAMES)
    for digit, name in enumerate(names)
}
_SPELLED_DIGIT = _build_alternation([*_DIGIT_MULTIPLIERS, *_WORD_TO_DIGIT])
_SPELLED_DIGIT_RUN = rf"\b{_SPELLED_DIGIT}(?:[ -]{_SPELLED_DIGIT}\b){{2,}}+"
_BRACKETED = r" ?[\[({{<] ?(?:{}) ?[\])}}>] ?"
_DOT = _BRACKETED.format(r"dot|\.") + "| dot |_dot_"
_DOMAIN_LABEL = "[a-z0-9-]{1,63}+"
_SPELLED_DOMAIN = rf"{_DOMAIN_LABEL}(?:(?:{_DOT}|\.){_DOMAIN_LABEL}){{0,6}}?(?:{_DOT})(?:{_TOP_LEVEL_DOMAINS})\b"
_AT = _BRACKETED.format("at|@") + f"| @ |(?: at |_at_)(?={_SPELLED_DOMAIN})"
_IGNORE_CASE_FLAGS = re.IGNORECASE | re.ASCII


@cache
def _normalize_homoglyph(character: str) -> str:
    """Map a homoglyph, such as a full-width or bold form, to ASCII; leave others unchanged."""
    if character.isdecimal():
        return str(unicodedata.decimal(character))
    normalized = _HOMOGLYPHS.get(character) or unicodedata.normalize("NFKC", character)
    return normalized if len(normalized) == 1 and normalized.isascii() else character


def _parse_spelled_digits(run: re.Match) -> str:
    word_pairs = pairwise(["", *re.split("[ -]", run[0].lower())])
    return "".join(
        _WORD_TO_DIGIT.get(word, "") * _DIGIT_MULTIPLIERS.get(prev, 1)
        for prev, word in word_pairs
    )


TRANSDUCERS = (
    Transducer(
        re.compile(
            "&(?:#[0-9]{1,6}|#[xX][0-9a-fA-F]{1,5}|commat|period|plus|nbsp|shy);"
        ),
        lambda match: html.unescape(match[0]),
    ),
    Transducer(re.compile("%(?:40|2[BbDdEe])"), lambda match: unquote(match[0])),
    Transducer(re.compile("[\u00ad\u200b-\u200f\u2060-\u2064\ufeff]"), lambda _: ""),
    Transducer(
        re.compile("[^\x00-\x7f\xc0-\u024f][^\x00-\x7f]*"),
        lambda match: "".join(map(_normalize_homoglyph, match[0])),
    ),
    Transducer(re.compile(_SPELLED_DIGIT_RUN), _parse_spelled_digits),
    Transducer(
        re.compile(rf"\b({_DIGIT_NAME})\b(?:[ -](?={_DIGIT_NAME}\b))?"),
        lambda match: str(_DIGIT_NAMES.index(match[1].lower())),
    ),
    Transducer(re.compile(r"[pP](?<!\w.)(?i:lus) ?(?=[0-9])", re.ASCII), lambda _: "+"),
    Transducer(re.compile(_AT, _IGNORE_CASE_FLAGS), lambda _: "@"),
    Transducer(re.compile(_DOT, _IGNORE_CASE_FLAGS), lambda _: "."),
)

_LOCAL_PART_CHARACTERS = frozenset(string.ascii_letters + string.digits + "._%+-")
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_NUMERIC_RUN = re.compile(r"[+0-9][ ().0-9-]{6,}")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _detect_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches of each kind that pass that kind's validation."""
    yield from _find_emails(text)
    for numeric_run in _NUMERIC_RUN.finditer(text):
        for kind, pattern, is_valid in _NUMERIC_DETECTORS:
            for match in pattern.finditer(text, *numeric_run.span()):
                if is_valid(match[0]):
                    yield Span(kind, *match.span())


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by scanning left from each domain; matching local parts first is quadratic."""
    last_end = 0
    for domain in _AT_DOMAIN.finditer(text):
        start = domain.start()
        while start > last_end and text[start - 1] in _LOCAL_PART_CHARACTERS:
            start -= 1
        if start < domain.start():
            last_end = domain.end()
            yield Span("email", start, last_end)


def _is_ip(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(text: str) -> bool:
    """Return whether the text has 12 to 19 digits and passes the Luhn check."""
    digits = [int(character) for character in reversed(text) if character.isdigit()]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 12 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


def _is_phone(text: str) -> bool:
    return 9 <= sum(map(str.isdigit, text)) <= 15


_NUMERIC_DETECTORS = (
    ("ip", _IP, _is_ip),
    ("card", _CARD, _is_card),
    ("phone", _PHONE, _is_phone),
)
