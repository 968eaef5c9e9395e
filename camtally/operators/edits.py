"""Match strings at edit distance one without pairwise comparison."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from camtally.session import get_shuffle_partitions

_BLOCK_SIZE = 64


def find_single_edit_pairs(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Return ``(source, target)`` edges between distinct strings that differ by one code point.

    Each string is expanded into all patterns formed by replacing a code point with a wildcard or
    inserting a wildcard. Two strings share a pattern if and only if they differ by one insertion,
    deletion or substitution. Each is linked only to the pattern's minimum id, which yields the
    same connected components as linking all pairs. A pattern matches at most one string per
    character of the alphabet.

    To keep long strings cheap, a pattern stores only the block of 64 code points containing the
    wildcard, plus a SHA-256 digest of the remainder.
    """
    text = F.col(text_col)
    masked_length = F.col("_blanked")
    start = F.col("_start")
    pattern_length = F.length(text) + 1 - masked_length
    block_length = _BLOCK_SIZE - 1 + masked_length
    remainder = _remove_substring(text, start, block_length)
    blocks = (
        df.withColumn("_blanked", F.explode(F.array(F.lit(0), F.lit(1))))
        .filter(pattern_length > 0)
        .withColumn(
            "_start",
            F.explode(F.sequence(F.lit(0), pattern_length - 1, F.lit(_BLOCK_SIZE))),
        )
        .select(
            F.col(id_col).alias("source"),
            masked_length,
            start,
            F.substring(text, start + 1, block_length).alias("_block"),
            F.when(remainder != "", F.unhex(F.sha2(remainder, 256))).alias("_rest"),
        )
        # A small input explodes into many patterns, so the input partitioning is too coarse.
        .repartition(get_shuffle_partitions(df.sparkSession), "source", "_start")
    )
    block, index = F.col("_block"), F.col("_index")
    indexes = F.explode(F.sequence(F.lit(0), F.length(block) - masked_length))
    patterns = blocks.withColumn("_index", indexes).select(
        "source",
        "_rest",
        (start + index).alias("_blank_at"),
        _remove_substring(block, index, masked_length).alias("_around"),
    )
    min_id = F.min("source").over(Window.partitionBy("_around", "_blank_at", "_rest"))
    return patterns.select("source", min_id.alias("target")).filter("source != target")


def _remove_substring(text: Column, start: Column, length: Column) -> Column:
    """Remove ``length`` code points from ``text``, beginning at the zero-based ``start``."""
    return F.concat(F.left(text, start), F.substr(text, start + length + 1))
