"""Production settings for the corpus operators, and the stages of the corpus pipeline.

Each stage takes the session, the previous stage's output and the folder of tables. Stages select
only the five document columns, so extra columns are dropped and cannot cause name collisions.
Nulls, empty or long texts and duplicate rows are handled as documented by the underlying operator.
Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from camtally.llm import toxicity
from camtally.llm.line_dedup import build_line_index, drop_repeated_lines
from camtally.llm.mixing import (
    TemperatureSampling,
    mix_to_targets,
    with_tokens_and_topic,
)
from camtally.llm.near_dedup.classes import drop_near_duplicates
from camtally.llm.packing import SequenceLimits, pack_sequences, explode_segments
from camtally.llm.texts import DOCUMENT_COLUMNS
from camtally.llm.tokenizing import tokenizer_path
from camtally.llm.url_filter import Rule
from camtally.sources.tables import Tables

URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)

TOXIC_GRADES = 2
BOILERPLATE_DOCUMENTS = 10

TOPICS = 8
MIX_TARGETS = {
    "source": TemperatureSampling(0.5),
    "lang": TemperatureSampling(0.7),
    "topic": TemperatureSampling(0.7),
}
MIX_SHARE = 0.5

TOKENIZER = "word_bpe_49k.json"
END_ID = 2
CONTEXT_TOKENS = 2048
SEQUENCE_LIMITS = SequenceLimits(tokens=4096, segments=64, loss_tokens=4096)
MAX_PADDING = 16


def train_severity_model(tables: Tables) -> toxicity.SeverityModel:
    """Train the severity model (clean, mild, severe) on the documents listed in ``labels``."""
    labels = tables.other("labels").select("doc_id", F.col("toxic").alias("grade"))
    examples = toxicity.sample_examples(tables.other("documents"), labels)
    return toxicity.fit_severity_model(
        toxicity.grade_by_intensity(examples, TOXIC_GRADES)
    )


def drop_boilerplate_lines(docs: DataFrame) -> DataFrame:
    """Drop lines that appear in ten or more documents."""
    return drop_repeated_lines(docs, build_line_index(docs), BOILERPLATE_DOCUMENTS)


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the severity model classifies as toxic."""
    model = train_severity_model(Tables(spark, folder))
    return toxicity.drop_toxic(docs.select(*DOCUMENT_COLUMNS), model)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop boilerplate lines and recompute ``n_chars``. Documents that become empty are kept."""
    trimmed = drop_boilerplate_lines(docs.select(*DOCUMENT_COLUMNS))
    return trimmed.withColumn("n_chars", F.length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def sample_mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Downsample to half of the tokens, rebalancing sources, languages and topics."""
    annotated = with_tokens_and_topic(docs.select(*DOCUMENT_COLUMNS), TOPICS)
    mixed = mix_to_targets(annotated, MIX_TARGETS, MIX_SHARE)
    return mixed.filter("is_sampled").select(*DOCUMENT_COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize and pack documents. Return one row per segment with its position and token ids."""
    tokenizer_file = tokenizer_path(TOKENIZER)
    return explode_segments(
        pack_sequences(
            docs, tokenizer_file, END_ID, SEQUENCE_LIMITS, max_padding=MAX_PADDING
        )
    )
