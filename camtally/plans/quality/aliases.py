"""Entity resolution for item names.

Names are first grouped by normalized spelling. Spellings are then linked using several kinds of
evidence, and all names in a connected component are mapped to one standard name.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from camtally.functions.text import normalize_words
from camtally.functions.values import explode_rows
from camtally.model import DETECTION, DETECTION_COLUMNS, ITEM, ITEM_CATALOG, TRUE_ITEM
from camtally.operators.components import connected_components
from camtally.operators.dedup import keep_highest
from camtally.operators.edits import find_single_edit_pairs
from camtally.operators.joins import lookup_join
from camtally.plans.detector.evaluation import get_reviewed_detections
from camtally.plans.quality.names import ROW_COUNT, most_frequent_name
from camtally.sources.versions import empty_table
from camtally.sources.workspace import materialize, materialize_with_cleanup

STANDARD_NAME = "standard_name"

# Minimum letters an abbreviation keeps per word, and how many times rarer it is than the full name.
STEM_LENGTH = 3
ABBREVIATION_FREQUENCY_RATIO = 10
# A typo must be this many times rarer than the correct name. Short names cause false matches.
TYPO_FREQUENCY_RATIO = 50
TYPO_MIN_LENGTH = 5
# To remap a name, support must exceed this multiple of its ground-truth count in reviews.
EVIDENCE_PER_CONFIRMATION = 10

_Z_95 = 1.96
_COUNT_COLUMNS = (ROW_COUNT, "detections", "confirmed", "listed")


def learn_aliases(
    detections: DataFrame,
    feed: DataFrame,
    reviews: DataFrame,
    catalog: DataFrame | None = None,
    labels: DataFrame | None = None,
    known_aliases: DataFrame | None = None,
) -> DataFrame:
    """Return one row per item name with its ``row_count``, ``standard_name`` and ``evidence``.

    * ``standard``: the name maps to itself;
    * ``spelling``: it differs only in case, separators, accents or character width;
    * ``known``: ``known_aliases`` gives it a ``standard_name``, which always takes precedence;
    * ``labels``: one ``catalog`` name has a significant majority in its detections' ``labels``;
    * ``reviews``: a significant majority of human reviews correct it to the same other name;
    * ``copies``: a significant majority of its detections have duplicates under one other name;
    * ``short_form``: it is an unambiguous word-by-word abbreviation of a far more frequent name;
    * ``typo``: it is one edit away from a far more frequent name.

    Labels, reviews and duplicates do not rely on string similarity, so they also find translations.
    Items that the detector merely confuses are not merged: a name that is in the catalog, or is
    often the ground truth in reviews, is treated as a distinct item and is not remapped.
    """
    records = detections.select(*DETECTION_COLUMNS).union(
        feed.select(*DETECTION_COLUMNS)
    )
    catalog_names = (
        empty_table(records.sparkSession, ITEM_CATALOG) if catalog is None else catalog
    )
    catalog_names = catalog_names.select(ITEM)
    if known_aliases is not None:
        known_aliases = known_aliases.select(ITEM, STANDARD_NAME).dropna()
        catalog_names = catalog_names.union(known_aliases.select(STANDARD_NAME))

    def build_mapping() -> DataFrame:
        pairs = (
            get_reviewed_detections(feed, reviews)
            .groupBy(ITEM, TRUE_ITEM)
            .count()
            .dropna()
        )
        review_counts = materialize(pairs, "verdicts")
        detection_names = materialize(
            records.dropna(subset=ITEM).groupBy(DETECTION, ITEM).count(), "sent"
        )
        names = materialize(
            _build_vocabulary(detection_names, review_counts, catalog_names.dropna()),
            "names",
        )
        spellings = materialize(_group_by_spelling(names), "spellings")

        proposals = [
            _propose_review_links(review_counts),
            _propose_duplicate_links(detection_names, spellings),
            _propose_abbreviation_links(spellings),
            _propose_typo_links(spellings),
        ]
        if labels is not None:
            proposals.append(
                _propose_label_links(detection_names, labels, catalog_names)
            )
        if known_aliases is not None:
            proposals.append(_propose_known_links(known_aliases))
        links = materialize(_select_best_links(proposals, spellings), "links")
        standard_names = materialize(
            _resolve_standard_names(spellings, links), "standards"
        )
        evidence = F.when(F.col(ITEM) == F.col(STANDARD_NAME), "standard").otherwise(
            F.coalesce("evidence", F.lit("spelling"))
        )
        mapping = lookup_join(names, standard_names, "spelling").withColumn(
            "evidence", evidence
        )
        return mapping.select(ITEM, ROW_COUNT, STANDARD_NAME, "evidence")

    return materialize_with_cleanup(records.sparkSession, build_mapping, "aliases")


def apply_aliases(df: DataFrame, aliases: DataFrame) -> DataFrame:
    """Replace each item name with its standard name, leaving unmapped names unchanged."""
    renames = aliases.filter(F.col(ITEM) != F.col(STANDARD_NAME)).select(
        ITEM, STANDARD_NAME
    )
    joined = lookup_join(df, renames, ITEM, "left")
    return joined.withColumn(ITEM, F.coalesce(STANDARD_NAME, ITEM)).select(*df.columns)


def _build_vocabulary(
    detection_names: DataFrame, review_counts: DataFrame, catalog_names: DataFrame
) -> DataFrame:
    """Return each name with its spelling and its row, detection, ground-truth and catalog counts."""
    counts = [
        detection_names.select(
            ITEM, F.col("count").alias(ROW_COUNT), F.lit(1).alias("detections")
        ),
        review_counts.select(
            F.col(TRUE_ITEM).alias(ITEM), F.col("count").alias("confirmed")
        ),
        catalog_names.withColumn("listed", F.lit(1)),
    ]
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), counts
    )
    sums = (F.zeroifnull(F.sum(name)).alias(name) for name in _COUNT_COLUMNS)
    return (
        combined.groupBy(ITEM)
        .agg(*sums)
        .withColumn("spelling", _normalize_spelling(ITEM))
    )


def _group_by_spelling(names: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    preferred_name = F.coalesce(
        F.min(F.when(F.col("listed") > 0, F.col(ITEM))), most_frequent_name()
    )
    grouped = names.groupBy("spelling").agg(preferred_name.alias(ITEM), *sums)
    nodes = grouped.withColumn("node", F.monotonically_increasing_id())
    return nodes.withColumn("words", normalize_words(ITEM))


def _propose_known_links(known_aliases: DataFrame) -> DataFrame:
    pairs = _count_spelling_pairs(
        known_aliases.withColumn("count", F.lit(1)), STANDARD_NAME
    )
    return _as_proposals(pairs, "other", "support", "known")


def _propose_label_links(
    detection_names: DataFrame, labels: DataFrame, catalog_names: DataFrame
) -> DataFrame:
    """Propose links by majority vote, with one vote per detection whose catalog labels agree."""
    catalog_labels = lookup_join(
        labels.select(DETECTION, ITEM), catalog_names, ITEM, "left_semi"
    )
    label_bounds = catalog_labels.groupBy(DETECTION).agg(
        F.min(ITEM).alias("label"), F.max(ITEM).alias("last")
    )
    votes = (
        detection_names.join(label_bounds.filter("label = last"), DETECTION)
        .groupBy(ITEM, "label")
        .count()
    )
    return _propose_majority_links(_count_spelling_pairs(votes, "label"), "labels")


def _propose_review_links(review_counts: DataFrame) -> DataFrame:
    return _propose_majority_links(
        _count_spelling_pairs(review_counts, TRUE_ITEM), "reviews"
    )


def _count_spelling_pairs(counts: DataFrame, target_col: str) -> DataFrame:
    pairs = counts.groupBy(
        _normalize_spelling(ITEM).alias("spelling"),
        _normalize_spelling(target_col).alias("other"),
    )
    return pairs.agg(F.sum("count").alias("support"))


def _propose_majority_links(pairs: DataFrame, evidence: str) -> DataFrame:
    top_candidates = pairs.groupBy("spelling").agg(
        F.max(F.struct("support", "other")).alias("best"),
        F.sum("support").alias("cases"),
    )
    significant = top_candidates.filter(
        _is_clear_majority(F.col("best.support"), F.col("cases"))
    )
    return _as_proposals(significant, "best.other", "best.support", evidence)


def _propose_duplicate_links(
    detection_names: DataFrame, spellings: DataFrame
) -> DataFrame:
    """Propose links from detection ids with exactly two names. Ids with more are ambiguous."""
    name_pairs = (
        detection_names.groupBy(DETECTION)
        .agg(
            F.min(ITEM).alias("one"),
            F.max(ITEM).alias("two"),
            F.count("*").alias("names"),
        )
        .filter("names = 2")
    )
    left = _normalize_spelling("one")
    right = _normalize_spelling("two")
    symmetric_pairs = explode_rows(
        [{"spelling": left, "other": right}, {"spelling": right, "other": left}]
    )
    pairs = (
        name_pairs.select(symmetric_pairs)
        .groupBy("spelling", "other")
        .agg(F.count("*").alias("support"))
    )
    top_candidates = keep_highest(pairs, "spelling", ["support", "other"]).join(
        spellings, "spelling"
    )
    significant = top_candidates.filter(
        _is_clear_majority(F.col("support"), F.col("detections"))
    )
    return _as_proposals(significant, "other", "support", "copies")


def _propose_abbreviation_links(spellings: DataFrame) -> DataFrame:
    """Link each abbreviation to a far more frequent full name, if one candidate dominates.

    The join key is a hash of the abbreviation's first word and the stems of its remaining words.
    """
    first_word = F.get("words", 0)
    remaining_words = F.slice("words", 2, F.size("words"))
    stems = F.transform(remaining_words, lambda word: F.left(word, F.lit(STEM_LENGTH)))
    prefix_lengths = F.sequence(
        F.least(F.lit(STEM_LENGTH), F.length(first_word)), F.length(first_word)
    )
    stemmed = spellings.filter(first_word.isNotNull()).withColumn(
        "stems", F.xxhash64(stems)
    )
    long_forms = (
        stemmed.filter(F.col(ROW_COUNT) >= ABBREVIATION_FREQUENCY_RATIO)
        .withColumn("length", F.explode(prefix_lengths))
        .select(
            F.xxhash64(F.left(first_word, "length"), "stems").alias("start"),
            F.col("node").alias("other_node"),
            F.col(ROW_COUNT).alias("other_rows"),
        )
    )
    short_forms = stemmed.withColumn("start", F.xxhash64(first_word, "stems"))
    meets_frequency_ratio = F.col(ROW_COUNT).between(
        1, F.col("other_rows") / ABBREVIATION_FREQUENCY_RATIO
    )
    candidates = short_forms.join(long_forms, "start").filter(meets_frequency_ratio)
    targets = spellings.select("node", "spelling", "words").toDF(
        "other_node", "other", "long_words"
    )
    is_abbreviation = F.forall(
        F.zip_with("long_words", "words", F.startswith), lambda is_prefix: is_prefix
    )
    top_candidates = (
        candidates.join(targets, "other_node")
        .filter(is_abbreviation)
        .groupBy("spelling", "detections")
        .agg(
            F.max(F.struct("other_rows", "other")).alias("best"),
            (F.sum("other_rows") - F.max("other_rows")).alias("rival_rows"),
        )
    )
    unambiguous = top_candidates.filter(
        F.col("best.other_rows") >= ABBREVIATION_FREQUENCY_RATIO * F.col("rival_rows")
    )
    return _as_proposals(unambiguous, "best.other", "detections", "short_form")


def _propose_typo_links(spellings: DataFrame) -> DataFrame:
    """Link each typo to a far more frequent spelling that is one edit away.

    Links point to the lowest id, so ids start with the negated row count to pick the most frequent.
    """
    nodes = spellings.filter(F.col(ROW_COUNT) > 0).select(
        F.struct((-F.col(ROW_COUNT)).alias("negated_rows"), "node").alias("id"),
        "spelling",
    )
    links = (
        find_single_edit_pairs(nodes, "id", "spelling")
        .filter(
            F.col("target.negated_rows")
            <= TYPO_FREQUENCY_RATIO * F.col("source.negated_rows")
        )
        .groupBy(F.col("source.node").alias("node"))
        .agg(F.min("target")["node"].alias("other_node"))
    )
    typos = spellings.filter(F.length("spelling") >= TYPO_MIN_LENGTH).join(
        links, "node"
    )
    corrections = lookup_join(typos, _as_targets(spellings), "other_node")
    return _as_proposals(corrections, "other", "detections", "typo")


def _as_proposals(
    df: DataFrame, target_col: str, support_col: str, evidence: str
) -> DataFrame:
    """Return links from ``spelling`` to ``other``, with their support count and evidence type."""
    links = df.select(
        "spelling",
        F.col(target_col).alias("other"),
        F.col(support_col).alias("support"),
    )
    return links.withColumn("evidence", F.lit(evidence))


def _as_targets(spellings: DataFrame) -> DataFrame:
    return spellings.select(
        F.col("spelling").alias("other"), F.col("node").alias("other_node")
    )


def _select_best_links(proposals: list[DataFrame], spellings: DataFrame) -> DataFrame:
    """Select at most one link per spelling: known aliases first, then labels, then highest support.

    Labels identify a catalog item directly, so like known aliases they skip the review threshold.
    """
    candidates = reduce(DataFrame.unionByName, proposals).filter("spelling != other")
    is_known = F.col("evidence") == "known"
    is_labelled = F.col("evidence") == "labels"
    has_enough_support = F.col("support") > EVIDENCE_PER_CONFIRMATION * F.col(
        "confirmed"
    )
    is_accepted = is_known | (
        (F.col("listed") == 0) & (is_labelled | has_enough_support)
    )
    accepted = candidates.join(spellings, "spelling").filter(is_accepted)
    priority = [is_known, is_labelled, "support", "evidence", "other"]
    best = keep_highest(accepted, "spelling", priority)
    links = lookup_join(best, _as_targets(spellings), "other")
    return links.select("node", "other_node", "evidence")


def _resolve_standard_names(spellings: DataFrame, links: DataFrame) -> DataFrame:
    """Map each spelling to its component's root name, or the most frequent if there is a cycle."""
    members = (
        spellings.join(
            connected_components(links, "node", "other_node"), "node", "left"
        )
        .join(links, "node", "left")
        .withColumn("family", F.coalesce("component", "node"))
    )
    sort_key = F.struct(F.isnotnull("evidence"), -F.col(ROW_COUNT), ITEM)
    standard_names = members.groupBy("family").agg(
        F.min(sort_key)[ITEM].alias(STANDARD_NAME)
    )
    evidence = F.when(F.col(ITEM) != F.col(STANDARD_NAME), F.col("evidence")).alias(
        "evidence"
    )
    return lookup_join(members, standard_names, "family").select(
        "spelling", STANDARD_NAME, evidence
    )


def _is_clear_majority(support: Column, total: Column) -> Column:
    """Check whether the lower bound of the 95% Wilson interval for the proportion exceeds 0.5."""
    return 2 * support - total > _Z_95 * F.sqrt(total)


def _normalize_spelling(column: str) -> Column:
    return F.array_join(normalize_words(column), "")
