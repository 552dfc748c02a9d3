"""Pure Python reference implementations of the text operators. They share no code with the operators."""

import re
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations

WHITESPACE_TOKEN_PATTERN = r"[^\x20\x09-\x0D]+"
ALPHANUMERIC_TOKEN_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def tokenize(text: str | None, pattern: str) -> list[str]:
    return re.findall(pattern, (text or "").encode().lower().decode())


def connected_components(
    num_nodes: int, has_edge: Callable[[int, int], bool]
) -> list[int]:
    """Label each node with the lowest node id in its component, by comparing all pairs."""
    labels = list(range(num_nodes))
    for i, j in combinations(range(num_nodes), 2):
        if labels[i] != labels[j] and has_edge(i, j):
            low, high = sorted([labels[i], labels[j]])
            labels = [low if label == high else label for label in labels]
    return labels


def shingles(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    tokens = tokenize(text, WHITESPACE_TOKEN_PATTERN)
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def jaccard_components(sets: Sequence[set], percent: int = 75) -> list[int]:
    def is_similar(i: int, j: int) -> bool:
        overlap = len(sets[i] & sets[j])
        return overlap > 0 and 100 * overlap >= percent * (
            len(sets[i]) + len(sets[j]) - overlap
        )

    return connected_components(len(sets), is_similar)


def remove_repeated_substrings(
    texts: Iterable[str | None], length: int
) -> list[tuple[list, bytes]]:
    """Return the removed spans and the remaining bytes of each text."""
    contents = [(text or "").encode() for text in texts]
    window_counts = Counter(
        c[i : i + length] for c in contents for i in range(len(c) - length + 1)
    )
    results = []
    for content in contents:
        removed_mask = bytearray(len(content))
        for i in range(len(content) - length + 1):
            if window_counts[content[i : i + length]] > 1:
                removed_mask[i : i + length] = b"\1" * length
        remaining = bytes(
            byte
            for byte, is_removed in zip(content, removed_mask, strict=True)
            if not is_removed
        )
        results.append(
            ([match.span() for match in re.finditer(b"\1+", removed_mask)], remaining)
        )
    return results


def find_phrase_matches(
    tokens: Sequence[str], phrase: Sequence[str], slop: int
) -> list[tuple[int, int]]:
    """Return the shortest span from each start that contains the phrase's words in order, within `slop`."""
    spans = []
    for start in (i for i, word in enumerate(tokens) if word == phrase[0]):
        matched = 0
        for i, word in enumerate(tokens[start : start + len(phrase) + slop], start):
            matched += word == phrase[matched]
            if matched == len(phrase):
                spans.append((start, i + 1))
                break
    return spans


def measure_contamination(
    text: str | None, items: Iterable[tuple], width: int = 10, slop: int = 0
) -> tuple[int, int, list[str]]:
    """Return a text's word count, its contaminated word count and the ids of the matching items."""
    tokens = tokenize(text, ALPHANUMERIC_TOKEN_PATTERN)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_tokens = tokenize(item_text, ALPHANUMERIC_TOKEN_PATTERN)
        for i in range(max(len(item_tokens) - width + 1, bool(item_tokens))):
            for span in find_phrase_matches(tokens, item_tokens[i : i + width], slop):
                hit_positions.update(range(*span))
                matched_ids.add("" if item_id is None else str(item_id))
    return len(tokens), len(hit_positions), sorted(matched_ids)


def edit_distance(source: Sequence, target: Sequence) -> int:
    row = list(range(len(target) + 1))
    for i, left in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, right in enumerate(target):
            row.append(
                min(prev_row[j] + (left != right), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def find_plain_identifiers(text: str) -> list[tuple[str, int, int]]:
    """Find unobfuscated PII spans using the simplest regex that defines each kind."""

    def extract_digits(match: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def passes_luhn(digits: list[int]) -> bool:
        weighted = [digit * (1 + i % 2) for i, digit in enumerate(reversed(digits))]
        return sum(value - 9 * (value > 9) for value in weighted) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda m: 12 <= len(extract_digits(m)) <= 19
            and passes_luhn(extract_digits(m)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda m: 9 <= len(extract_digits(m)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def text_statistics(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, code points in words, symbols, duplicate lines and words in repeated 5-grams."""
    text = text or ""
    words = re.findall(WHITESPACE_TOKEN_PATTERN, text)
    lines = [
        line for line in text.split("\n") if re.search(WHITESPACE_TOKEN_PATTERN, line)
    ]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
