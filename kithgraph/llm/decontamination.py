"""Detect training documents that contain benchmark passages, using a positional index."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    collect_set,
    expr,
    greatest,
    sort_array,
    struct,
    xxhash64,
)

from kithgraph.llm import arrays
from kithgraph.llm.corpus import Corpus
from kithgraph.llm.phrase_index import PhraseIndex
from kithgraph.llm.tasks import map_batches
from kithgraph.llm.words import ALPHANUMERIC_MASK, TokenizedTexts
from kithgraph.operators.skew import lookup_join_ids
from kithgraph.storage.scratch import materialize


def benchmark_matches(
    index: PhraseIndex, benchmark: DataFrame, *, window_words: int = 10, slop: int = 0
) -> DataFrame:
    """Find windows of the benchmark `text`, returning `key`, `item_id`, `start`, `end` and `exact`.

    A window is `window_words` consecutive words of an item. A shorter item yields one window, and
    an item without words yields none. A match may contain up to `slop` extra words. Rows with the
    same `item_id`, including null, are treated as one item.
    """

    def build_windows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        words = TokenizedTexts.of(batch["text"], ALPHANUMERIC_MASK)
        widths = np.minimum(words.counts, window_words)
        window_counts = np.where(widths > 0, words.counts - widths + 1, 0)
        item_indices = arrays.parent_indices(window_counts)
        positions = arrays.concat_ranges(
            arrays.concat_ranges(words.offsets[:-1], window_counts),
            widths[item_indices],
        )
        terms = words.hashes().view(np.int64)[positions]
        yield pa.record_batch(
            {
                "phrase_id": batch["phrase_id"].take(item_indices),
                "terms": arrays.to_list_array(
                    terms, arrays.lengths_to_offsets(widths[item_indices])
                ),
            }
        )

    items = benchmark.select("item_id", "text", xxhash64("item_id").alias("phrase_id"))
    phrases = map_batches(
        items, build_windows, "phrase_id long, terms array<long>", "text"
    )
    matches = materialize(index.search(phrases.distinct(), slop))
    item_id_lookup = items.select("phrase_id", "item_id").distinct()
    return lookup_join_ids(matches, item_id_lookup, ["phrase_id"], "inner").drop(
        "phrase_id"
    )


def contamination(
    docs: DataFrame, benchmark: DataFrame, *, window_words: int = 10, slop: int = 0
) -> DataFrame:
    """Return each document's `doc_id`, `n_words`, matched word count `n_hit` and `item_ids`.

    Item ids are sorted as strings, with a null id as the empty string. A null or empty text has no
    words and no hits. Matches never span documents, and duplicate rows each produce an output row.
    """
    corpus = Corpus.of(docs)
    index = PhraseIndex.build(corpus.texts)
    hits = (
        benchmark_matches(index, benchmark, window_words=window_words, slop=slop)
        .groupBy("key")
        .agg(
            _covered_length(sort_array(collect_set(struct("start", "end")))).alias(
                "n_hit"
            ),
            expr("sort_array(collect_set(ifnull(string(item_id), ''))) AS item_ids"),
        )
    )
    return (
        corpus.texts.join(index.word_counts(), "key")
        .join(hits, "key", "left")
        .fillna(0, ["n_hit"])
        .selectExpr(
            "doc_id", "n_words", "n_hit", "ifnull(item_ids, array()) AS item_ids"
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, *, window_words: int = 10, slop: int = 0
) -> DataFrame:
    """Return the rows of `docs` in which `contamination` finds no hits."""
    corpus = Corpus.of(docs)

    def find_contaminated_keys() -> DataFrame:
        index = PhraseIndex.build(corpus.texts)
        matches = benchmark_matches(
            index, benchmark, window_words=window_words, slop=slop
        )
        return matches.select("key").distinct()

    return corpus.without(find_contaminated_keys)


def _covered_length(spans: Column) -> Column:
    """Count the positions covered by the union of the sorted spans."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reach"], span["end"])
        newly_covered = max_end - greatest(acc["reach"], span["start"])
        return struct(
            (acc["count"] + newly_covered).alias("count"), max_end.alias("reach")
        )

    return aggregate(spans, expr("named_struct('count', 0L, 'reach', 0L)"), merge_span)[
        "count"
    ]
