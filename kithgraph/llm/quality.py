"""Rejecting documents whose statistics are unlike those of their language and source.

Two fixed rules catch stubs and texts that repeat themselves. For the rest, no threshold is set by
hand: each language and source gets a robust estimate of what its documents look like, and those far
from it are rejected. All of this is built-in SQL; no row passes through Python.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, min_by, posexplode, sqrt, struct

from kithgraph.llm import robust
from kithgraph.llm.corpus import Corpus
from kithgraph.operators.skew import lookup_join_ids, lookup_join_saved
from kithgraph.storage.scratch import materialize

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

_WINDOW = 5
# Each statistic, transformed towards a bell shape, with the least spread that it is granted. In
# order: word length, and the shares of symbols, of capitals, of non-letters and of repeated lines.
_FEATURES = {
    "ln(word_chars / n_words)": 0.1,
    "sqrt(n_symbols / word_chars)": 0.04,
    "sqrt(n_capitals / word_chars)": 0.05,
    "sqrt(n_non_letters / word_chars)": 0.08,
    "sqrt(n_dup_lines / n_lines)": 0.15,
}


def evaluate_quality(
    docs: DataFrame,
    *,
    support: float = 0.6,
    confidence: float = 0.9999,
    least_group: int = 50,
) -> DataFrame:
    """Each document's `doc_id`, `STATISTICS`, `base_failed`, `kept` and Mahalanobis `distance`.

    A document fails the base rules with under 10 words, or with over 20% of them in five-word
    windows that occur twice; so does a null or empty text. Those have no distance and shape no
    estimate. The others are kept if their distance is within the chi-square quantile `confidence`.

    Estimates rest on the tightest share `support` of a group's distinct vectors, so copies and
    repeated rows count once, though each gets a row. A null `lang` or `source` is a value like any
    other. A group with fewer than `least_group` vectors is judged with its whole language, or else
    with the whole corpus. If that is too small as well, only the base rules apply.
    """
    measured = text_statistics(docs, ["doc_id", "lang", "source"])
    judged = _apply_quality_rules(measured, support, confidence, least_group)
    return judged.select("doc_id", *STATISTICS, "base_failed", "kept", "distance")


def drop_low_quality(
    docs: DataFrame,
    *,
    support: float = 0.6,
    confidence: float = 0.9999,
    least_group: int = 50,
) -> DataFrame:
    """The rows of `docs` that `judge_quality` keeps."""
    corpus = Corpus.of(docs)
    keyed = corpus.rows.select(col(corpus.key).alias("key"), "text", "lang", "source")
    measured = text_statistics(keyed, ["key", "lang", "source"])
    return corpus.without(
        lambda: _apply_quality_rules(measured, support, confidence, least_group).where(
            "NOT kept"
        )
    )


def text_statistics(docs: DataFrame, carried: list[str]) -> DataFrame:
    """The `carried` columns, and counts over each whole `text` in time close to its length."""
    window = ", ".join(f"words[at + {shift}]" for shift in range(_WINDOW))
    starts = f"sequence(0, size(words) - {_WINDOW})"
    # Hashes prove cheaply that most texts repeat no window. The others have theirs sorted, which
    # puts equal windows side by side.
    sorted_windows = f"""CASE
        WHEN size(words) <= {_WINDOW} THEN NULL
        WHEN size(array_distinct(transform({starts}, at -> xxhash64({window}))))
            <= size(words) - {_WINDOW}
        THEN sort_array(transform({starts}, at -> struct(concat_ws(' ', {window}) AS text, at)))
    END"""
    repeated_starts = """sort_array(filter(windows, (own, n) ->
        own.text = get(windows, n - 1).text OR own.text = get(windows, n + 1).text).at)"""
    gains = (
        f"transform(repeated, (at, n) -> least(at - get(repeated, n - 1), {_WINDOW}))"
    )
    # A value that comes out of a generator is computed once, and never inside the loops above.
    return (
        docs.select(*carried, expr("ifnull(string(text), '') AS text"))
        .selectExpr(
            *carried,
            r"""inline(array(struct(
                regexp_extract_all(text, r'[^\x20\x09-\x0D]+', 0) AS words,
                filter(split(text, '\n'), line -> line RLIKE r'[^\x20\x09-\x0D]') AS lines,
                regexp_count(text, '[#*$%&|<>]') AS n_symbols,
                regexp_count(text, r'\p{Lu}') AS n_capitals,
                regexp_count(text, r'[^\p{L}\p{M}\x20\x09-\x0D]') AS n_non_letters)))""",
        )
        .selectExpr(
            *carried,
            "bigint(size(words)) AS n_words",
            "bigint(length(array_join(words, ''))) AS word_chars",
            "bigint(n_symbols) AS n_symbols",
            "n_capitals",
            "n_non_letters",
            "size(lines) AS n_lines",
            "bigint(size(lines) - size(array_distinct(lines))) AS n_dup_lines",
            f"""ifnull(transform(transform(array({sorted_windows}), windows -> {repeated_starts}),
                repeated -> aggregate({gains}, 0L, (total, gain) -> total + gain))[0], 0)
                AS n_repeat_words""",
        )
    )


def _apply_quality_rules(
    measured: DataFrame, support: float, confidence: float, least_group: int
) -> DataFrame:
    if not (0.5 <= support < 1 and 0 < confidence < 1):
        raise ValueError(
            "support must be from 0.5 to under 1, and confidence between 0 and 1"
        )
    names = [f"x{number}" for number in range(len(_FEATURES))]
    too_repetitive = f"100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    rows = materialize(measured).selectExpr(
        "*",
        f"n_words < {MIN_WORDS} OR {too_repetitive} AS base_failed",
        *[
            f"if(base_failed, NULL, {value}) AS x{number}"
            for number, value in enumerate(_FEATURES)
        ],
        "xxhash64(0, lang IS NULL, lang, source IS NULL, source) AS own_group",
        "array(own_group, xxhash64(1, lang), 2L) AS groups",
    )
    vectors = rows.where("NOT base_failed").select(
        explode("groups").alias("group"), *names
    )
    vectors = materialize(vectors.distinct())
    large_enough = vectors.groupBy("group").count().where(col("count") >= least_group)
    vectors = lookup_join_ids(
        vectors, large_enough.select("group"), ["group"], "left_semi"
    )
    models = robust.fit_mcd(vectors, list(_FEATURES.values()), support)

    choices = rows.select(
        "own_group", posexplode("groups").alias("width", "group")
    ).distinct()
    narrowest = (
        lookup_join_saved(choices, models, ["group"], "inner")
        .groupBy("own_group")
        .agg(min_by(struct(*models.frame.columns), "width").alias("model"))
        .select("own_group", "model.*")
    )
    limit = robust.chi_square_quantile(confidence, len(names))
    return (
        robust.with_distance(
            lookup_join_ids(rows, narrowest, ["own_group"], "left"), len(names)
        )
        .withColumn(
            "kept", expr(f"NOT base_failed AND ifnull(distance <= {limit}D, true)")
        )
        .withColumn("distance", sqrt("distance"))
    )
