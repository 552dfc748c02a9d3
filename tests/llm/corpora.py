"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import frame

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "key _key node group size fields spans score words removed n_removed_lines count".split()

SYLLABLES = {
    "north": ["ka", "ku", "rik", "tok", "ur", "sk", "ek"],
    "south": ["lé", "mou", "ai", "ño", "bel", "oi", "ia"],
    "east": ["ша", "ри", "но", "ве", "ду", "ль", "ом"],
}


def generate_words(
    rng: random.Random, num_words: int, lang: str = "north"
) -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def generate_text(rng: random.Random, num_words: int, lang: str = "north") -> str:
    return " ".join(generate_words(rng, num_words, lang))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Apply up to `num_edits` random word substitutions, deletions or insertions to the text."""
    words = text.split(" ")
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = generate_words(
            rng, rng.randint(0, 1), "south"
        )
    return " ".join(words)


def generate_lines_with_passage(
    rng: random.Random, passage: str, num_lines: int, own_words: tuple[int, int]
) -> list[str]:
    """Generate lines that embed the passage at a random position among words unique to each line."""
    lines = []
    for _ in range(num_lines):
        words = [f"w{rng.getrandbits(40)}" for _ in range(rng.randint(*own_words))]
        words.insert(rng.randint(0, len(words)), passage)
        lines.append(" ".join(words))
    return lines


def make_edge_case_rows(long_words: int = 30_000) -> list[tuple]:
    """Return rows with nulls in each column, blank and very long texts, duplicate rows and a duplicate id."""
    rng = random.Random(0)
    duplicate_text = generate_text(rng, 90)
    null_id_text = generate_text(rng, 90, "south")
    return [
        (-7, None, "north", "web"),
        (-6, "", "north", "web"),
        (-5, " \n\t\r\n", None, "web"),
        (-4, "12 + 34 = 46", "north", None),
        (-3, duplicate_text, "north", "web"),
        (-3, duplicate_text, "north", "web"),
        (-3, generate_text(rng, 40, "east"), "east", "books"),
        (-2, "Ünï \0 😀 <|endoftext|> ÀB c d", "south", "books"),
        (None, null_id_text, "south", "web"),
        (2**62, null_id_text, "south", "web"),
        (None, None, None, None),
        (-(2**62), generate_text(rng, long_words), "north", "books"),
    ]


def make_document_rows(texts: Iterable[str | None]) -> list[tuple]:
    return [(doc_id, text, "north", "web") for doc_id, text in enumerate(texts)]


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a two-partition documents DataFrame with extra columns that collide with internal names."""
    extra_columns = {name: lit("extra") for name in CONFLICTING_COLUMNS}
    return (
        frame(spark, rows, DOCUMENTS_SCHEMA).repartition(2).withColumns(extra_columns)
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows deterministically, even if they contain nulls or mixed types."""
    return sorted(map(tuple, rows), key=repr)
