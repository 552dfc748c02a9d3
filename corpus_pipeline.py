"""Clean a raw document corpus and pack it into training sequences.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

DATA_FOLDER contains `documents.parquet`, `labels.parquet` and `benchmark.parquet`. Each stage reads
the previous stage's output. All stages except the last preserve their input schema, and handle
nulls, long texts, duplicate rows and empty tables as described in `kithgraph.llm`.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from kithgraph.llm.corpus import in_fold, read_table, unique_column_name
from kithgraph.llm.decontamination import drop_contaminated
from kithgraph.llm.jaccard import drop_near_duplicates
from kithgraph.llm.lines import dedup_lines
from kithgraph.llm.queries import packed_pieces
from kithgraph.llm.toxicity import drop_toxic, train_toxicity_model
from kithgraph.session import build_session
from kithgraph.storage.scratch import compute_and_save


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with a toxicity score of 0.5 or more. Null and empty texts are kept.

    One of five folds is held out from training, so its labels can be used for evaluation.
    """
    model = train_toxicity_model(
        docs.where(~in_fold(0, 5)), read_table(spark, sf_dir, "labels")
    )
    return drop_toxic(docs, model)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines, keeping one per group, and update `n_chars`.

    Documents that become blank are dropped. Those that were already null or blank are kept.
    """
    count_col = unique_column_name(docs, "n_removed_lines")
    changed = col(count_col) > 0
    deduped = dedup_lines(docs, count_as=count_col).where(
        ~changed | col("text").rlike(r"\S")
    )
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        deduped = deduped.withColumn(
            "n_chars", when(changed, length).otherwise(col("n_chars"))
        )
    return deduped.drop(count_col)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest `doc_id` in each near-duplicate cluster, and all texts without words."""
    return drop_near_duplicates(docs)


def remove_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a word 10-gram of a benchmark item, or all of a shorter item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences and return the chunks with their token `ids`.

    A null or empty text yields a chunk that contains only the end-of-document token.
    """
    return packed_pieces(docs)


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, freeing each stage's tables once the next stage is saved."""
    docs = read_table(spark, sf_dir, "documents")
    previous_table = None
    for _, stage in STAGES:
        stage_table = compute_and_save(spark, partial(stage, spark, docs, sf_dir))
        if previous_table:
            previous_table.discard()
        docs = stage_table.frame
        previous_table = stage_table
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into sequences."
    )
    parser.add_argument("data", help="folder of the input tables")
    parser.add_argument("output", help="new folder for the pieces")
    given = parser.parse_args()
    run(build_session("corpus pipeline"), given.data).write.parquet(given.output)
