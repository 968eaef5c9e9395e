"""Document toxicity grading using ordinal regression on terms (words and word stems)."""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from camtally.arguments import require_positive
from camtally.llm.hashing import count_distinct_hashes, parent_indices, hash_terms
from camtally.llm.ordinal import SparseMatrix, fit_cumulative_logit
from camtally.llm.texts import (
    clean_text,
    to_list_array,
    split_batches,
    slice_by_bytes,
    select_clean_text,
)
from camtally.operators.dedup import keep_lowest
from camtally.sources.workspace import discarding_intermediates, materialize_narrow

MAX_EXAMPLES = 50_000
MAX_FEATURES = 8192
# Assumes that keeping a toxic document costs three times as much as dropping a clean one.
THRESHOLD = 0.25

# Inflected forms and compounds share a prefix, so forms unseen in training still get a weight.
_STEM_BYTES = (4, 6)
# Added to the word count so that a single word cannot dominate a very short text.
_LENGTH_SMOOTHING = 100
# Minimum ratio of toxic to (clean + 1) document frequency for a term to be a toxicity marker.
_MARKER_ODDS = 3
# Minimum trend significance and mean grade shift for selecting a term, in standard deviations.
_MIN_TREND = 3
_MIN_SHIFT = 0.25


@dataclass(frozen=True)
class TrainingExamples:
    """Labelled documents as a document-term count matrix over an ascending ``vocabulary``."""

    vocabulary: np.ndarray
    counts: SparseMatrix
    n_words: np.ndarray
    grades: np.ndarray


@dataclass(frozen=True)
class SeverityModel:
    """One weight per term hash and one threshold between each pair of adjacent ``grades``."""

    vocabulary: np.ndarray
    weights: np.ndarray
    thresholds: tuple[float, ...]
    grades: tuple[int, ...]


def sample_examples(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_features: int = MAX_FEATURES,
) -> TrainingExamples:
    """Build training data from ``labels`` (``doc_id``, ``grade``), where grade 0 is clean.

    At most ``max_examples`` labelled documents are sampled by hash. Spark counts all their terms
    and selects the ``max_features`` whose presence has the strongest trend with the grade. Only
    those counts are collected to the driver. Labels with a null or no matching document are
    skipped. Ids are deduplicated, keeping the highest grade and the longest text.
    """
    require_positive("max_examples", max_examples)
    require_positive("max_features", max_features)
    texts = select_clean_text(docs)
    grades = (
        labels.groupBy("doc_id")
        .agg(F.max("grade").cast("long").alias("grade"))
        .dropna()
    )
    matched_labels = grades.join(texts.select("doc_id").distinct(), "doc_id")
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    schema = "doc_id long, grade long, n_words long, term array<int>, count array<int>"
    term_counts = texts.join(F.broadcast(sampled_labels), "doc_id").mapInArrow(
        _count_example_terms, schema
    )
    with discarding_intermediates(docs.sparkSession):
        longest_first = [-F.col("n_words"), F.hash("term", "count")]
        sample = materialize_narrow(
            keep_lowest(term_counts, "doc_id", longest_first), "examples"
        )
        metadata = (
            sample.select("doc_id", "grade", "n_words").toArrow().sort_by("doc_id")
        )
        doc_ids, grades, n_words = (column.to_numpy() for column in metadata)
        doc_terms = sample.select(
            "doc_id", "grade", F.inline(F.arrays_zip("term", "count"))
        )
        top_terms = materialize_narrow(
            _rank_terms_by_trend(doc_terms, grades).limit(max_features), "terms"
        )
        selected = (
            doc_terms.join(F.broadcast(top_terms), "term")
            .select("doc_id", "term", "count")
            .toArrow()
        )
    vocabulary, column = np.unique(
        selected["term"].to_numpy().view(np.uint32), return_inverse=True
    )
    row = np.searchsorted(doc_ids, selected["doc_id"].to_numpy())
    order = np.lexsort((column, row))
    counts = SparseMatrix(
        row[order], column[order], selected["count"].to_numpy()[order], len(vocabulary)
    )
    return TrainingExamples(vocabulary, counts, n_words, grades)


def grade_by_intensity(examples: TrainingExamples, levels: int) -> TrainingExamples:
    """Convert binary toxicity labels into grades from 0 to ``levels``.

    Toxic examples are bucketed into quantiles by their density of toxicity marker terms.
    """
    require_positive("levels", levels)
    is_toxic = examples.grades > 0
    if not is_toxic.any():
        return examples
    row, column, count, n_terms = examples.counts
    toxic_freq, clean_freq = (
        np.bincount(column, mask[row], n_terms) for mask in (is_toxic, ~is_toxic)
    )
    is_marker = toxic_freq >= _MARKER_ODDS * (clean_freq + 1)
    marker_tf = (
        _normalize_term_frequency(count, examples.n_words[row]) * is_marker[column]
    )
    density = np.bincount(row, marker_tf, len(is_toxic))
    bin_edges = np.quantile(density[is_toxic], np.arange(1, levels) / levels)
    return replace(
        examples, grades=is_toxic * (1 + np.searchsorted(bin_edges, density))
    )


def fit_severity_model(
    examples: TrainingExamples, penalty: float = 0.01
) -> SeverityModel:
    """Fit the cumulative-link model.

    Each feature is scaled by how far its examples' ranks deviate from the mean, following Wang and
    Manning (2012), so common, uninformative terms are regularized the most. If the examples have
    only one grade, the model always predicts it. With no examples, it predicts grade 0.
    """
    grades, ranks = np.unique(examples.grades, return_inverse=True)
    row, column, count, n_terms = examples.counts
    rank_deviation = np.bincount(
        column, ranks[row] - ranks.sum() / max(1, len(ranks)), n_terms
    )
    scale = abs(rank_deviation) / (np.bincount(column, minlength=n_terms) + 1)
    values = _normalize_term_frequency(count, examples.n_words[row]) * scale[column]
    features = SparseMatrix(row, column, values, n_terms)
    weights, thresholds = fit_cumulative_logit(features, ranks, penalty)
    classes = tuple(grades.tolist()) or (0,)
    return SeverityModel(
        examples.vocabulary, weights * scale, tuple(thresholds.tolist()), classes
    )


def grade_documents(
    docs: DataFrame, model: SeverityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``expected_severity``, median ``grade`` and ``toxic_probability`` per row.

    ``toxic_probability`` is the probability of a grade above 0, and ``is_toxic`` is true when it is
    at least ``threshold``. No shuffle is needed. Null and empty texts score as texts with no known
    terms, and long texts are not truncated. Duplicate rows get the same score, null ids pass
    through and extra columns are ignored. Empty input produces empty output.
    """
    scored = docs.select("doc_id", _score(model).alias("score"))
    expected = F.lit(float(model.grades[0]))
    median = F.lit(model.grades[0])
    for grade_step, cutpoint in zip(np.diff(model.grades).tolist(), model.thresholds):
        expected += grade_step * _sigmoid(F.col("score") - cutpoint)
        median += F.when(F.col("score") >= cutpoint, grade_step).otherwise(0)
    probability = _toxic_probability(F.col("score"), model)
    return scored.select(
        "doc_id",
        expected.alias("expected_severity"),
        median.alias("grade"),
        probability.alias("toxic_probability"),
        (probability >= threshold).alias("is_toxic"),
    )


def drop_toxic(
    docs: DataFrame, model: SeverityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Drop rows that ``grade_documents`` classifies as toxic, preserving all columns."""
    return docs.filter(_toxic_probability(_score(model), model) < threshold)


def _sigmoid(value: Column) -> Column:
    return 1 / (1 + F.exp(-value))


def _toxic_probability(score: Column, model: SeverityModel) -> Column:
    n_clean_grades = sum(grade <= 0 for grade in model.grades)
    if n_clean_grades in (0, len(model.grades)):
        return F.lit(float(n_clean_grades == 0))
    return _sigmoid(score - model.thresholds[n_clean_grades - 1])


def _normalize_term_frequency(count: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Return the square root of the smoothed term frequency per hundred words."""
    return np.sqrt(100.0 * count / (n_words + _LENGTH_SMOOTHING))


def _score(model: SeverityModel) -> Column:
    """Return the weighted sum of the features of ``text``."""

    def score_texts(texts: pa.Array) -> np.ndarray:
        terms, counts, offsets, n_words = _term_counts(texts)
        vocab_index = np.searchsorted(model.vocabulary, terms)
        in_vocab = np.append(model.vocabulary, -1)[vocab_index] == terms
        row = parent_indices(offsets)[in_vocab]
        weighted = model.weights[vocab_index[in_vocab]] * _normalize_term_frequency(
            counts[in_vocab], n_words[row]
        )
        return np.bincount(row, weighted, len(texts))

    @F.arrow_udf("double")
    def severity_score(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    [],
                    *(
                        score_texts(texts[row_slice])
                        for row_slice in slice_by_bytes(texts)
                    ),
                ]
            )
        )

    return severity_score(clean_text("text"))


def _term_counts(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct terms, their counts, their offsets and the text's word count."""
    hashes, offsets, n_words = hash_terms(texts, _STEM_BYTES)
    return *count_distinct_hashes(hashes, offsets), n_words


def _count_example_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        terms, counts, offsets, n_words = _term_counts(batch["text"])
        yield (
            batch.select(["doc_id", "grade"])
            .append_column("n_words", pa.array(n_words))
            .append_column("term", to_list_array(terms.view(np.int32), offsets))
            .append_column("count", to_list_array(counts.astype(np.int32), offsets))
        )


def _rank_terms_by_trend(doc_terms: DataFrame, grades: np.ndarray) -> DataFrame:
    """Rank terms found in multiple examples by the Cochran-Armitage trend test, strongest first.

    Terms with equal counts in every example, like a word and a stem unique to it, are deduplicated.
    """
    mean, stddev = (
        (float(grades.mean()), float(grades.std())) if len(grades) else (0.0, 0.0)
    )
    doc_freq = F.count("*")
    shift = F.abs(F.avg("grade") - mean)
    trend = shift * F.sqrt(doc_freq / (1 - doc_freq / (len(grades) + 1)))
    is_significant = (
        (doc_freq > 1) & (trend > _MIN_TREND * stddev) & (shift > _MIN_SHIFT * stddev)
    )
    fingerprint = F.bit_xor(F.xxhash64("doc_id", "count")).alias("pattern")
    candidates = (
        doc_terms.groupBy("term")
        .agg(F.when(is_significant, trend).alias("trend"), fingerprint)
        .dropna()
    )
    return (
        keep_lowest(candidates, "pattern", "term")
        .orderBy(F.desc("trend"), "term")
        .select("term")
    )
