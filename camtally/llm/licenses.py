"""License detection using an exact set-containment join between text blocks and templates.

Candidates are pruned with the PPJoin filters (Xiao et al., 2008). The corpus is processed only with
DataFrame operations, so no Python runs on the executors.
"""

import math
import operator
import re
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from camtally.arguments import require_fraction
from camtally.llm.license_texts import PHRASES, TEMPLATES
from camtally.llm.texts import select_clean_text
from camtally.sources.workspace import materialize

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


class LicenseScan(NamedTuple):
    """Result of ``scan_licenses``.

    ``matches`` has one row per matching block-template pair: ``doc_id``, ``block_start`` (a
    zero-based word offset), ``label``, ``template`` and ``containment``.

    ``documents`` has one row per input row: ``doc_id``, ``n_words``, ``n_base`` (the number of
    exact phrase matches), ``first_word`` and ``last_word`` (start positions of the first and last
    phrase match, or null), ``base_labels`` (from phrases), ``labels`` (from phrases and templates)
    and ``score`` (the highest containment of any match, or 0). Labels are deduplicated, sorted and
    comma-separated.
    """

    matches: DataFrame
    documents: DataFrame


class _Template(NamedTuple):
    label: str
    template: str
    tokens: list[str]
    needed: int


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = 0.8,
    stride: int = 48,
) -> LicenseScan:
    """Find exact phrase matches, and blocks with at least ``threshold`` of a template's tokens.

    Text is lowercased and split into words on ASCII punctuation and whitespace. Tokens are word
    bigrams. A block of ``2 * stride`` tokens starts every ``stride`` words, so a notice of up to
    ``stride`` words always fits within one block, regardless of line wrapping.

    The corpus is read once. Only tokens that appear in a template can contribute to an overlap, so
    only those are stored and shuffled. Collected and broadcast data is bounded by template size.

    Null text is treated as empty and long texts are not truncated. Duplicate rows are scanned
    separately, null IDs pass through and extra columns are ignored. Empty input gives empty output.
    """
    require_fraction("threshold", threshold)
    compiled_templates = [
        _compile_template(label, template, threshold, stride)
        for label, template_texts in templates.items()
        for template in template_texts
    ]
    if not compiled_templates or not all(map(_tokenize, phrases)):
        raise ValueError("there must be a template, and a word in every phrase")
    vocabulary = sorted(
        {token for template in compiled_templates for token in template.tokens}
    )
    scanned = materialize(_scan_documents(docs, vocabulary, phrases), "license-scan")
    token_order = _sort_by_frequency(scanned, vocabulary)
    matches = _containment_join(
        _build_blocks(scanned, token_order, stride), compiled_templates, token_order
    )

    matches_by_row = matches.groupBy("row").agg(
        F.collect_set("label").alias("found"), F.max("containment").alias("score")
    )
    base_labels = F.col("phrases.label")
    documents = scanned.join(matches_by_row, "row", "left").select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.place").cast("long").alias("first_word"),
        F.array_max("phrases.place").cast("long").alias("last_word"),
        _concat_labels(base_labels).alias("base_labels"),
        _concat_labels(F.concat(base_labels, F.coalesce("found", F.array()))).alias(
            "labels"
        ),
        F.zeroifnull("score").alias("score"),
    )
    return LicenseScan(matches.drop("row"), documents)


def _tokenize(wording: str) -> list[str]:
    return re.findall(_WORD_PATTERN, wording.lower())


def _concat_labels(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")


def _compile_template(
    label: str, template: str, threshold: float, stride: int
) -> _Template:
    words = _tokenize(template)
    if not 2 <= len(words) <= stride:
        raise ValueError(
            f"a template needs from 2 to stride = {stride} words: {template!r}"
        )
    tokens = sorted(set(map(" ".join, pairwise(words))))
    return _Template(
        label, template, tokens, max(1, math.ceil(round(threshold * len(tokens), 9)))
    )


def _scan_documents(
    docs: DataFrame, vocabulary: list[str], phrases: Mapping[str, str]
) -> DataFrame:
    """Extract each document's matching ``phrases`` and vocabulary ``tokens``, with positions."""
    first_words = {_tokenize(text)[0] for text in [*vocabulary, *phrases]}

    def word_at(pos: Column) -> Column:
        return F.get("words", pos)

    def token_at(pos: Column) -> Column:
        token = F.concat(word_at(pos), F.lit(" "), word_at(pos + 1))
        return F.struct(pos.alias("place"), token.alias("token"))

    def find_phrase(phrase: str, label: str) -> Column:
        def matches_at(pos: Column) -> Column:
            indexed_words = enumerate(_tokenize(phrase))
            return reduce(
                operator.and_, (word_at(pos + i) == word for i, word in indexed_words)
            )

        return F.transform(
            F.filter("openings", matches_at),
            lambda pos: F.struct(pos.alias("place"), F.lit(label).alias("label")),
        )

    words = F.regexp_extract_all(F.lower("text"), F.lit(_WORD_PATTERN), 0)
    candidate_starts = F.transform(
        "words", lambda word, pos: F.when(word.isin(*first_words), pos)
    )
    tokens = F.filter(
        F.transform("openings", token_at), lambda x: x["token"].isin(vocabulary)
    )
    empty_phrases = F.array().cast("array<struct<place: int, label: string>>")
    return (
        select_clean_text(docs)
        .select("doc_id", words.alias("words"))
        .withColumn("openings", F.array_compact(candidate_starts))
        .select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            F.size("words").cast("long").alias("n_words"),
            F.concat(empty_phrases, *map(find_phrase, phrases, phrases.values())).alias(
                "phrases"
            ),
            tokens.alias("tokens"),
        )
    )


def _sort_by_frequency(scanned: DataFrame, vocabulary: list[str]) -> list[str]:
    """Sort the vocabulary by ascending corpus frequency."""
    tokens = scanned.select(F.explode("tokens.token").alias("token"))
    frequency = dict(tokens.groupBy("token").count().collect())
    return sorted(vocabulary, key=lambda token: (frequency.get(token, 0), token))


def _build_blocks(scanned: DataFrame, token_order: list[str], stride: int) -> DataFrame:
    """Collect each block's token ranks into ``held``.

    Blocks overlap, so a token belongs to both its own block and the previous one.
    """
    block_start = F.col("place") - F.col("place") % stride
    rank = (F.array_position(F.lit(token_order), F.col("token")) - 1).cast("int")
    return (
        scanned.select("row", "doc_id", F.inline("tokens"))
        .select("row", "doc_id", "place", rank.alias("rank"))
        .repartition("row")
        .withColumn(
            "block_start", F.explode(F.array(block_start, block_start - stride))
        )
        .filter("block_start >= 0")
        .groupBy("row", "doc_id", "block_start")
        .agg(F.sort_array(F.collect_set("rank")).alias("held"))
    )


def _containment_join(
    blocks: DataFrame, templates: list[_Template], token_order: list[str]
) -> DataFrame:
    """Return all block-template pairs that share at least ``needed`` tokens.

    Uses prefix filtering: with all sets sorted by ascending corpus frequency, the first token that
    a matching pair shares falls in a short prefix of each set. Only prefix tokens are join keys, so
    frequent tokens, which would match almost everything, rarely generate candidates.
    """

    def to_struct(template: _Template) -> Column:
        fields = template._asdict()
        fields["wanted"] = sorted(map(token_order.index, fields.pop("tokens")))
        return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))

    def explode_prefix(df: DataFrame, column: str, min_overlap: Column) -> DataFrame:
        prefix = F.slice(
            column, 1, F.greatest(F.size(column) - min_overlap + 1, F.lit(0))
        )
        return df.select("*", F.posexplode(prefix).alias(f"{column}_skipped", "rank"))

    global_min_overlap = F.lit(min(template.needed for template in templates))
    probes = explode_prefix(blocks, "held", global_min_overlap)
    template_rows = F.inline(F.array(*map(to_struct, templates)))
    single_row = blocks.sparkSession.range(1, numPartitions=1)
    index = explode_prefix(single_row.select(template_rows), "wanted", F.col("needed"))
    length_filter = F.size("held") >= F.col("needed")
    positional_filter = F.size("held") - F.col("held_skipped") >= F.col("needed")
    overlap = F.array_intersect("wanted", "held")
    is_first_shared_token = F.array_min(overlap) == F.col("rank")
    containment = (F.size(overlap) / F.size("wanted")).alias("containment")
    return (
        probes.join(F.broadcast(index), "rank")
        .filter(length_filter & positional_filter)
        .filter((F.size(overlap) >= F.col("needed")) & is_first_shared_token)
        .select("row", "doc_id", "block_start", "label", "template", containment)
    )
