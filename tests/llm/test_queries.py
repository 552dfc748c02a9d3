"""Test the text jobs and the pipeline on sample tables, edge-case rows and empty tables."""

import random
import textwrap
import zlib
from hashlib import sha256
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from kithgraph.llm import queries, queries_sql
from kithgraph.llm.chat import conversation_digests, format_conversations
from kithgraph.llm.corpus import read_table
from kithgraph.storage.scratch import materialize
from tests.llm import brute_force
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    create_documents_df,
    apply_random_edits,
    sort_rows,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    generate_lines_with_passage,
)
from tests.support import (
    to_arrow_table,
    assert_matches_sql,
    frame,
    new_session,
    to_sorted_rows,
)
from tests.watching import rows_moved, watching

pytestmark = pytest.mark.side_by_side

TABLE_SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "labels": "doc_id bigint, toxic bigint",
    "benchmark": "item_id bigint, text string",
}
JOBS = [
    queries.personal_data,
    queries.repeated_strings,
    queries.language_id,
    queries.fuzzy_lines,
    queries.benchmark_overlap,
    queries.jaccard_components,
    queries.toxicity_scores,
    queries.mixture_packing,
    queries.quality_outliers,
    corpus_pipeline.run,
]


def write_tables(data_dir: Path, **rows_by_table: list[tuple]) -> str:
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            to_arrow_table(rows_by_table.get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    rng = random.Random(5)
    article, footer, question, body = (
        generate_text(rng, size) for size in (200, 8, 15, 50)
    )
    injected_texts = [
        f"{article}\n{footer}",
        f"{body}\n{footer}",
        f"{article}\n{footer}",
        textwrap.fill(article),
        f"{generate_text(rng, 50)} {question}",
        *[f"{generate_text(rng, 50)} you stupid idiot" for _ in range(8)],
    ]
    rows = (
        make_document_rows(injected_texts + [generate_text(rng, 50) for _ in range(40)])
        + make_edge_case_rows()
    )
    labels = [(5, 1), (0, 0), (None, None)]
    data_dir = write_tables(tmp_path, labels=labels, benchmark=[(1, question)])
    docs_df = create_documents_df(spark, rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    expected_ids = [row[0] for row in rows]
    expected_dtypes = docs_df.dtypes
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for (name, stage), removed_ids in zip(
        filter_stages, [range(5, 13), [2, -3, None], [3], [4]], strict=True
    ):
        docs_df = materialize(stage(spark, docs_df, data_dir))
        for doc_id in removed_ids:
            expected_ids.remove(doc_id)
        assert docs_df.dtypes == expected_dtypes, name
        assert sort_rows(docs_df.select("doc_id").collect()) == sort_rows(
            zip(expected_ids)
        ), name
    assert to_sorted_rows(docs_df.where("doc_id = 1").select("text", "n_chars")) == [
        (body, len(body))
    ]
    assert sort_rows(
        pack(spark, docs_df, data_dir).where("start = 0").select("doc_id").collect()
    ) == (sort_rows(zip(expected_ids)))


def test_near_duplicates_with_edited_lines_are_not_packed(spark, tmp_path):
    rng = random.Random(6)
    originals = [[generate_text(rng, 40) for _ in range(5)] for _ in range(30)]
    # Synthetic near-duplicates, with 5, 10 and 15 percent of the words changed in three lines.
    near_duplicates = [
        [
            apply_random_edits(rng, line, edits)
            for line, edits in zip(lines, [0, 2, 4, 0, 6], strict=True)
        ]
        for lines in originals
    ]
    data_dir = write_tables(
        tmp_path,
        documents=make_document_rows(map("\n".join, originals + near_duplicates)),
    )
    packed_df = corpus_pipeline.run(spark, data_dir)
    assert {row.doc_id for row in packed_df.collect()} == set(range(len(originals)))


def test_line_deduplication_scales_linearly_when_lines_share_a_passage(spark, tmp_path):
    rng, spark = random.Random(7), new_session(
        spark, {"spark.sql.adaptive.enabled": False}
    )
    passage = generate_text(rng, 60)

    def measure_cost(num_lines: int) -> int:
        # Synthetic lines with just enough unique words to stay below the similarity threshold.
        docs_df = create_documents_df(
            spark,
            make_document_rows(
                generate_lines_with_passage(rng, passage, num_lines, own_words=(16, 17))
            ),
        )
        with watching(spark, rows_moved) as row_counts:
            deduplicated_df = corpus_pipeline.remove_repeated_lines(
                spark, docs_df, str(tmp_path)
            )
        assert deduplicated_df.count() == num_lines
        return sum(row_counts)

    assert measure_cost(1000) < 6 * measure_cost(200)


def test_repeated_strings_match_brute_force(spark, small_data):
    docs = to_sorted_rows(
        read_table(spark, small_data, "documents").select("doc_id", "text")
    )
    expected = brute_force.remove_repeated_substrings([text for _, text in docs], 400)
    assert to_sorted_rows(queries.repeated_strings(spark, small_data)) == [
        (
            doc_id,
            size := len(text.encode()),
            size - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, text), (spans, kept_bytes) in zip(docs, expected, strict=True)
    ]


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (queries.benchmark_overlap, queries_sql.BENCHMARK_OVERLAP),
        (queries.jaccard_components, queries_sql.JACCARD_COMPONENTS),
    ],
    ids=["benchmark_overlap", "jaccard_components"],
)
def test_job_matches_reference_sql(spark, medium_data, job, statement):
    assert_matches_sql(job(spark, medium_data), statement, medium_data)


def test_language_id_is_accurate_on_held_out_documents(spark, small_data):
    docs_df = read_table(spark, small_data, "documents").select("doc_id", "lang")
    predictions = (
        queries.language_id(spark, small_data).join(docs_df, "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    is_correct = [row.lang_pred == row.lang for row in predictions if row.held_out]
    assert sum(is_correct) >= 0.95 * len(is_correct) > 0


def test_held_out_labels_do_not_leak_into_scores(spark, medium_data, tmp_path):
    docs = to_sorted_rows(read_table(spark, medium_data, "documents").drop("n_chars"))
    labels = dict(
        to_sorted_rows(
            read_table(spark, medium_data, "labels").select("doc_id", "toxic")
        )
    )
    scored_rows = to_sorted_rows(queries.toxicity_scores(spark, medium_data))
    held_out = {
        doc_id: predicted
        for doc_id, is_held_out, _, predicted in scored_rows
        if is_held_out and doc_id in labels
    }
    assert sum(
        labels[doc_id] == predicted for doc_id, predicted in held_out.items()
    ) > 0.95 * len(held_out)

    flipped_labels = [
        (doc_id, label ^ (doc_id in held_out)) for doc_id, label in labels.items()
    ]
    data_dir = write_tables(tmp_path, documents=docs, labels=flipped_labels)
    assert to_sorted_rows(queries.toxicity_scores(spark, data_dir)) == scored_rows


@pytest.mark.parametrize("job", JOBS)
def test_empty_tables_return_empty_result(spark, tmp_path, job):
    result_df = job(spark, write_tables(tmp_path))
    assert result_df.columns[0] == "doc_id" and result_df.collect() == []


def test_empty_turns_return_no_conversations(spark):
    turns_df = frame(spark, [], "conv_id bigint, turn bigint, role string, text string")
    assert conversation_digests(format_conversations(turns_df)).collect() == []
