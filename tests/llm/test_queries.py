"""Integration tests for the queries and the corpus pipeline, using the sample tables."""

import hashlib
import html
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from kinroll.llm import queries, queries_sql
from kinroll.llm.tokens import default_tokenizer_path
from kinroll.session import materialize
from tests.building import collect_sorted, make_df
from tests.comparing import assert_same_rows
from tests.llm import test_jaccard, test_personal_data
from tests.llm.corpus import (
    collect_by_id,
    make_documents,
    prose,
    read_sample_rows,
    add_conflicting_columns,
)


@pytest.fixture(scope="module")
def texts(sample_dir) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] for row in read_sample_rows(sample_dir, "documents")
    }


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.nearest_embeddings, queries_sql.NEAREST_SIGN_CODES_SQL),
        (queries.deduplicated_passages, queries_sql.REMOVE_REPEATED_PASSAGES_SQL),
    ],
    ids=["nearest_embeddings", "deduplicated_passages"],
)
def test_query_matches_sql(spark, sample_dir, query, sql):
    with duckdb.connect() as connection:
        for table_name in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{sample_dir}/{table_name}.parquet'"
            )
        expected = connection.sql(sql).to_arrow_table()
    actual = query(spark, sample_dir).toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(actual, expected.to_pylist())


def test_flags_all_contaminated_documents_with_few_false_positives(
    spark, sample_dir, texts
):
    benchmark_texts = [row["text"] for row in read_sample_rows(sample_dir, "benchmark")]
    contaminated_ids = {
        doc_id
        for doc_id, text in texts.items()
        if any(item in text for item in benchmark_texts)
    }
    flagged_ids = set(
        collect_by_id(
            queries.contaminated_documents(spark, sample_dir).filter("contaminated")
        )
    )
    assert (
        contaminated_ids
        and contaminated_ids <= flagged_ids
        and len(flagged_ids) < 1.2 * len(contaminated_ids)
    )


def test_page_texts_extracts_article_content(spark, sample_dir):
    actual = collect_by_id(queries.page_texts(spark, sample_dir), "page_id")
    for page in read_sample_rows(sample_dir, "pages"):
        parts = re.split(
            "</?(?:p|h1)>",
            re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        blocks = (
            " ".join(html.unescape(re.sub("<[^>]*>", " ", part)).split())
            for part in parts
        )
        expected_text = "\n\n".join(filter(None, blocks))
        assert actual[page["page_id"]][1:4] == (
            page["url"],
            expected_text,
            len(expected_text),
        )


def test_language_accuracy_on_held_out_documents(spark, sample_dir):
    actual = collect_by_id(queries.document_languages(spark, sample_dir))
    docs = read_sample_rows(sample_dir, "documents")
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in actual.items()
    )
    assert (
        np.mean(
            [
                actual[d["doc_id"]].lang_pred == d["lang"]
                for d in docs
                if actual[d["doc_id"]].held_out
            ]
        )
        > 0.99
    )


def test_packed_pieces_have_correct_token_ids_and_minimal_padding(
    spark, sample_dir, texts
):
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    token_ids = {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids + [0]
        for doc_id, text in texts.items()
    }
    sequence_lengths = Counter()
    for row in queries.packed_pieces(spark, sample_dir).orderBy("offset").collect():
        assert row.ids_crc32 == zlib.crc32(
            np.array(token_ids[row.doc_id][row.start : row.start + row.length], "<u4")
        )
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert (
        sequence_lengths.total() == sum(map(len, token_ids.values()))
        and max(sequence_lengths.values()) == 2048
    )
    assert len(sequence_lengths) <= sequence_lengths.total() / 2048 + 2


def test_quality_selection_agrees_with_labels(spark, sample_dir):
    actual = collect_by_id(queries.quality_selection(spark, sample_dir))
    labels = read_sample_rows(sample_dir, "labels")
    assert (
        np.mean([actual[row["doc_id"]].selected == row["quality"] for row in labels])
        > 0.95
    )


def test_toxicity_f1_on_held_out_documents(spark, sample_dir):
    actual = collect_by_id(queries.toxicity_scores(spark, sample_dir))
    labels = read_sample_rows(sample_dir, "labels")
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in actual.items()
    )
    confusion = Counter(
        (actual[x["doc_id"]].predicted, x["toxic"])
        for x in labels
        if actual[x["doc_id"]].held_out
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        > 0.7
    )


def test_personal_data_digests_match_reference_spans(spark, sample_dir, texts):
    for doc_id, row in collect_by_id(
        queries.personal_data_spans(spark, sample_dir)
    ).items():
        expected_spans = [
            ":".join(map(str, span))
            for span in test_personal_data.base_spans(texts[doc_id])
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert row[1:5] == tuple(
            sum(span.startswith(kind) for span in expected_spans)
            for kind in test_personal_data.REFERENCE_RULES
        )
        assert set(expected_spans) <= set(row.spans.split(","))


def test_near_duplicates_match_brute_force(spark, sample_dir, texts):
    assert collect_sorted(
        queries.near_duplicate_classes(spark, sample_dir)
    ) == test_jaccard.brute_force(texts)


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    benchmark_text = " ".join(prose(1, 20))
    clean_text = " ".join(prose(2, 90))
    rows = [
        (1, clean_text),
        (1, clean_text),
        (2, f"{clean_text} more"),
        (3, None),
        (4, "123"),
        (5, f"abc {benchmark_text}"),
        (None, "abc def"),
    ]
    rows += [(6, "abc ada@example.org")]
    docs = make_df(
        spark,
        "doc_id long, text string, lang string, n_chars long",
        [(*row, "xx", None) for row in rows],
    )
    docs = add_conflicting_columns(docs)
    make_documents(spark, [benchmark_text]).toDF("item_id", "text").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )

    ids_by_stage, input_dtypes = [], docs.dtypes
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, str(tmp_path)))
        ids_by_stage.append([doc_id for (doc_id,) in collect_sorted(docs, "doc_id")])
        assert docs.dtypes == input_dtypes
    assert ids_by_stage == [[None, 1, 1, 2, 5, 6], [1, 5, 6], [1, 6], [1, 6]]
    remaining_rows = collect_sorted(docs, "doc_id", "text", "n_chars", "spans")
    assert remaining_rows == [
        (1, clean_text, None, "other"),
        (6, "abc [EMAIL]", 11, "other"),
    ]
    packed = collect_by_id(corpus_pipeline.STAGES[-1][1](spark, docs, ""))
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    assert tokenizer.decode(np.frombuffer(packed[6].ids, "<u4")[:-1]) == "abc [EMAIL]"


def test_pipeline_runs_on_empty_tables(spark, sample_dir, tmp_path):
    for table_name in ("documents", "benchmark"):
        queries.read_table(spark, sample_dir, table_name).limit(0).write.parquet(
            str(tmp_path / f"{table_name}.parquet")
        )
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.count() == 0 and {"doc_id", "ids", "sequence_id", "offset"} < set(
        packed_df.columns
    )
