"""Jobs that run each text operator on the tables in a directory and return compact audit results.

Where an operator returns full texts or lists, the job returns their counts and digests instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, sha2, size, transform

from kithgraph.llm import (
    decontamination,
    jaccard,
    language,
    lines,
    packing,
    pii,
    quality,
    repeats,
    toxicity,
)
from kithgraph.llm.corpus import in_fold, read_table
from kithgraph.llm.tokens import tokenizer_file

PACKING_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 2


def personal_data(spark: SparkSession, data: str) -> DataFrame:
    """Count each document's unobfuscated PII spans by kind, and list all as `kind:start:end`."""

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    def count_spans(kind: str) -> Column:
        return size(
            F.filter(unobfuscated_spans, lambda span: span["kind"] == kind)
        ).cast("long")

    unobfuscated_spans = F.filter("spans", lambda span: ~span["disguised"])
    return pii.find_personal_data(read_table(spark, data, "documents")).select(
        "doc_id",
        *[count_spans(kind).alias(f"n_{kind}") for kind in pii.PII_KINDS],
        sha2(format_spans(unobfuscated_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def repeated_strings(spark: SparkSession, data: str) -> DataFrame:
    """Remove duplicated 400-byte substrings and summarize each document's remaining text."""
    return repeats.remove_repeats(read_table(spark, data, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def language_id(spark: SparkSession, data: str) -> DataFrame:
    """Predict every document's language, with a quarter of them held out from training."""
    docs = read_table(spark, data, "documents")
    held_out = in_fold(2, 4)
    network = language.train_language_network(docs.where(~held_out))
    return language.identify_language(docs, network).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def fuzzy_lines(spark: SparkSession, data: str) -> DataFrame:
    """Deduplicate similar lines and summarize each document's remaining text."""
    docs = read_table(spark, data, "documents").select("doc_id", "text")
    return lines.dedup_lines(docs).selectExpr(
        "doc_id",
        "n_removed_lines",
        "bigint(length(ifnull(text, ''))) AS kept_chars",
        "sha2(ifnull(text, ''), 256) AS kept_sha256",
    )


def benchmark_overlap(spark: SparkSession, data: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and hash the matched item ids."""
    docs, benchmark = (
        read_table(spark, data, name) for name in ("documents", "benchmark")
    )
    return decontamination.contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def jaccard_components(spark: SparkSession, data: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 0.75."""
    return jaccard.near_duplicates(read_table(spark, data, "documents"))


def toxicity_scores(spark: SparkSession, data: str) -> DataFrame:
    """Score every document's toxicity, with a fifth of them held out from training."""
    docs = read_table(spark, data, "documents")
    held_out = in_fold(0, 5)
    model = toxicity.train_toxicity_model(
        docs.where(~held_out), read_table(spark, data, "labels")
    )
    predicted = (col("score") >= 0.5).cast("int")
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def quality_outliers(spark: SparkSession, data: str) -> DataFrame:
    """Compute text statistics for every document and flag outliers by language and source."""
    return quality.evaluate_quality(read_table(spark, data, "documents"))


def mixture_packing(spark: SparkSession, data: str) -> DataFrame:
    """Pack all documents into 4096-token sequences that each preserve the source proportions."""
    return packed_pieces(read_table(spark, data, "documents")).drop("ids")


def packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Run `pack_mixture` with the standard vocabulary and add a checksum of each piece's ids."""
    tokenizer_path = tokenizer_file(PACKING_VOCABULARY, tokenizer_dir)
    return packing.pack_mixture(
        docs, tokenizer_path, end_id=END_OF_DOCUMENT
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
        "ids",
    )
