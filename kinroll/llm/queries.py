"""Queries that run each corpus operator with its production settings on the full tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from kinroll.llm.decontamination import find_benchmark_overlaps, flag_contaminated
from kinroll.llm.hamming import find_nearest_codes, sign_code
from kinroll.llm.jaccard import jaccard_join
from kinroll.llm.language import identify_languages, train_language_model
from kinroll.llm.main_text import extract_main_text
from kinroll.llm.packing import pack_pieces
from kinroll.llm.personal_data import find_personal_data, train_span_classifier
from kinroll.llm.quality import resample_by_quality
from kinroll.llm.substrings import remove_repeated_passages
from kinroll.llm.tokens import tokenize_into_pieces
from kinroll.llm.toxicity import score_toxicity, train_toxicity_model
from kinroll.llm.training import assign_fold


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours, by Hamming distance of sign bits, of each embedding whose id is divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    codes = embeddings.select(
        col("vec_id").alias("id"), sign_code(col("embedding")).alias("code")
    )
    return find_nearest_codes(codes, codes.filter("id % 100 = 0"), k=10)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that share a 13-word window with a benchmark item, allowing up to two mismatched words."""
    docs = read_table(spark, data_dir, "documents")
    return flag_contaminated(
        docs, find_benchmark_overlaps(docs, read_table(spark, data_dir, "benchmark"))
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in code points."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        "n_template",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on two thirds of them; the rest are ``held_out``."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", (assign_fold(3) == 1).alias("held_out")
    )
    model = train_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed 2,048-token sequences, with a checksum of its token ids."""
    pieces = tokenize_into_pieces(read_table(spark, data_dir, "documents"))
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight, targeting those labelled good, and whether resampling selects it."""
    return resample_by_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows seen in earlier documents, returning word counts and a digest of the remaining text."""
    deduplicated = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    normalized_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, training on three quarters of the labels; the rest are ``held_out``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = assign_fold(4) == 2
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= 0.3).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base span counts by kind, a digest of its base spans, and all spans as ``kind:start:end``."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def count_base_spans(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    base_spans = F.filter("spans", lambda span: span["base"])
    return find_personal_data(docs, train_span_classifier(docs)).select(
        "doc_id",
        *map(count_base_spans, ("email", "ip", "card", "phone")),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count, at a Jaccard threshold of 0.8 on five-word shingles."""
    return jaccard_join(read_table(spark, data_dir, "documents"))
