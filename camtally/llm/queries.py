"""Queries that run the corpus operators with production settings on a folder of tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from camtally.llm import recipe
from camtally.llm.licenses import scan_licenses
from camtally.llm.mixing import mix_to_targets, with_tokens_and_topic
from camtally.llm.near_dedup.classes import near_duplicate_classes
from camtally.llm.token_counts import count_tokens
from camtally.llm.tokenizing import tokenizer_path
from camtally.llm.toxicity import grade_documents
from camtally.llm.vector_search import build_forest, quantize, top_inner_products
from camtally.sources.tables import Tables
from camtally.sources.workspace import materialize


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return near_duplicate_classes(_read_documents(spark, folder))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability in the target mixture and whether it is sampled."""
    docs = _read_documents(spark, folder).select("doc_id", "source", "lang", "text")
    annotated = materialize(
        with_tokens_and_topic(docs, recipe.TOPICS).drop("text"), "described"
    )
    return mix_to_targets(annotated, recipe.MIX_TARGETS, recipe.MIX_SHARE)


def toxicity_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's expected severity, from 0 (clean) to 2 (severe)."""
    return grade_documents(
        _read_documents(spark, folder),
        recipe.train_severity_model(Tables(spark, folder)),
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document segment's position in the training sequences, with a checksum."""
    segments = recipe.pack(spark, _read_documents(spark, folder), folder)
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return segments.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "loss_tokens",
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five neighbours by inner product for every fiftieth embedding."""
    vectors = quantize(Tables(spark, folder).other("embeddings"), 256)
    return top_inner_products(
        build_forest(vectors), vectors.filter("vec_id % 50 = 0"), 5
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's boilerplate line count and a digest of the remaining text."""
    trimmed = recipe.drop_boilerplate_lines(
        _read_documents(spark, folder).select("doc_id", "text")
    )
    digest = F.sha2("text", 256).alias("kept_sha256")
    return trimmed.select("doc_id", "n_lines", "n_dropped", digest)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the context length."""
    counts = count_tokens(
        _read_documents(spark, folder), tokenizer_path(recipe.TOKENIZER)
    )
    over_limit = (F.col("n_tokens") > recipe.CONTEXT_TOKENS).alias("over_limit")
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit, "n_chunks", "overlap_chars"
    )


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licenses that each document names or quotes."""
    return scan_licenses(_read_documents(spark, folder)).documents


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder).other("documents")
