"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve their input columns. ``sf_dir`` is the directory containing the ``documents`` and ``benchmark`` tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from kinroll.llm.decontamination import find_benchmark_overlaps, drop_contaminated
from kinroll.llm.jaccard import jaccard_join, deduplicate_by_class
from kinroll.llm.language import identify_languages, train_language_model
from kinroll.llm.packing import pack_pieces
from kinroll.llm.personal_data import find_personal_data, train_span_classifier
from kinroll.llm.queries import read_table
from kinroll.llm.tokens import tokenize_into_pieces
from kinroll.session import make_scratch_path

MIN_LANGUAGE_SCORE = 0.65


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or a low language score. Keep all if there are no ``lang`` labels to train on."""
    model = train_language_model(docs)
    if not model.languages:
        return docs
    return (
        identify_languages(_wrap_in_doc_struct(docs), model)
        .filter(col("score") >= MIN_LANGUAGE_SCORE)
        .select("doc.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest id, per cluster of exact and near duplicates. Rows with a null id are dropped."""
    return deduplicate_by_class(docs, jaccard_join(docs, count_links=False))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from a benchmark item."""
    return drop_contaminated(
        docs, find_benchmark_overlaps(docs, read_table(spark, sf_dir, "benchmark"))
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with a type placeholder, such as ``[EMAIL]``, and update ``n_chars`` where the text changed."""
    detections = find_personal_data(
        _wrap_in_doc_struct(docs), train_span_classifier(docs)
    )
    redacted = (
        col("doc")
        .withField("text", col("redacted"))
        .withField("n_chars", length("redacted").cast("long"))
    )
    return detections.select(
        when(size("spans") > 0, redacted).otherwise(col("doc")).alias("doc")
    ).select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ``ids`` and its position in a 2,048-token sequence."""
    return pack_pieces(tokenize_into_pieces(docs))


def _wrap_in_doc_struct(docs: DataFrame) -> DataFrame:
    """Nest each row in a ``doc`` struct so that columns added by an operator cannot overwrite the input columns."""
    return docs.select(struct("*").alias("doc"), "text")


STAGES = [
    ("language", keep_identified_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = make_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
