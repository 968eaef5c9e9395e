"""URL classification by explicit rules, with gradient-boosted trees as the fallback."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from camtally.arguments import ColumnOrName, require_positive
from camtally.llm.texts import clean_text
from camtally.sources.workspace import materialize, scratch_folder

MAX_EXAMPLES = 100_000

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_FOLDS = 5
_PRIOR_EXAMPLES = 2
_EXAMPLES_PER_TASK = 25_000


class Rule(NamedTuple):
    """A verdict for URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


@dataclass(frozen=True)
class UrlModel:
    """The fitted trees, plus total and blocked training URL counts per ``suffix``."""

    trees: GBTClassificationModel | None
    suffixes: DataFrame
    blocked_share: float


def extract_host(url: ColumnOrName) -> Column:
    """Return the ASCII-lowercased host, or an empty string if there is none.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``.
    """
    host = F.regexp_extract(clean_text(url), _HOST_AND_PATH_PATTERN, 1)
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def extract_path(url: ColumnOrName) -> Column:
    """Return the path: everything after the host up to ``?`` or ``#``."""
    return F.regexp_extract(clean_text(url), _HOST_AND_PATH_PATTERN, 2)


def train_url_model(
    labelled_urls: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    trees: int = 16,
    max_depth: int = 4,
) -> UrlModel:
    """Fit gradient-boosted trees on the columns ``url`` and ``blocked`` (boolean).

    At most ``max_examples`` distinct rows are sampled by hash, which also bounds the suffix table.
    Suffix statistics are computed out-of-fold to prevent target leakage. One fold gets no
    statistics at all, so the trees learn to classify unseen hosts from lexical features alone.

    Rows with a null are skipped and duplicate rows count once. Unless both classes are present,
    the model scores every URL with the overall blocked share, which is 0 for empty input.
    """
    require_positive("max_examples", max_examples)
    deduplicated = (
        labelled_urls.select("url", F.col("blocked").cast("int")).dropna().distinct()
    )
    sample = deduplicated.orderBy(F.xxhash64("url"), "blocked").limit(max_examples)
    fold = F.pmod(F.hash("url"), F.lit(_FOLDS))
    with scratch_folder(labelled_urls.sparkSession, "urls") as scratch:
        examples = materialize(
            _parse_urls(sample).withColumn("fold", fold), "examples", scratch
        )
        [(n_examples, blocked_share)] = examples.agg(
            F.count("*"), F.avg("blocked")
        ).collect()
        suffixes = examples.select(
            "fold", "blocked", F.explode(F.array(*_suffix_hashes())).alias("suffix")
        )
        suffix_stats = materialize(
            _count_seen_and_blocked(suffixes, ["suffix"]).coalesce(1), "suffixes"
        )
        if blocked_share in (None, 0, 1):
            return UrlModel(None, suffix_stats, blocked_share or 0.0)

        other_folds = F.array_remove(
            F.sequence(F.lit(1), F.lit(_FOLDS - 1)), F.col("fold")
        )
        out_of_fold = _count_seen_and_blocked(
            suffixes.withColumn("fold", F.explode(other_folds)), ["suffix", "fold"]
        )
        featurized = _with_features(examples, out_of_fold, blocked_share).select(
            "features", "blocked"
        )
        training_data = featurized.repartition(
            math.ceil(n_examples / _EXAMPLES_PER_TASK)
        )
        classifier = GBTClassifier(
            labelCol="blocked",
            maxIter=trees,
            maxDepth=max_depth,
            stepSize=0.3,
            maxBins=64,
            seed=1,
        )
        return UrlModel(classifier.fit(training_data), suffix_stats, blocked_share)


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Return each row's ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_score``.

    The longest rule matching ``url`` applies, and block rules win ties. If no rule matches, the URL
    is blocked when the model's probability is at least ``threshold``. ``pages`` is not shuffled.

    Null URLs are treated as empty and long URLs are not truncated. Duplicate rows get the same
    verdict, null ids pass through and extra columns are ignored. Empty input produces empty output.
    """
    urls = _parse_urls(pages.select("page_id", "url"))
    if model.trees is None:
        score = F.lit(model.blocked_share)
    else:
        urls = model.trees.transform(
            _with_features(urls, model.suffixes, model.blocked_share)
        )
        score = vector_to_array(F.col("probability"))[1]
    rule = _match_longest_rule(rules)
    model_verdict = F.when(score >= threshold, "block").otherwise("allow")
    return urls.select(
        "page_id",
        "host",
        "path",
        rule["name"].alias("rule"),
        F.coalesce(rule["verdict"], model_verdict).alias("verdict"),
        score.alias("block_score"),
    )


def entropy(text: Column) -> Column:
    """Return the Shannon entropy of a text's characters, in bits."""

    def add_term(acc: Column, character: Column) -> Column:
        probability = 1 - F.length(F.replace(text, character)) / F.length(text)
        return acc - probability * F.log2(probability)

    characters = F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)."), 0))
    return F.aggregate(characters, F.lit(0.0), add_term)


def _parse_urls(df: DataFrame) -> DataFrame:
    parts = {
        "url": clean_text("url"),
        "host": extract_host("url"),
        "path": extract_path("url"),
    }
    return df.withColumns(parts)


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    matches = []
    for rule in sorted(
        rules, key=lambda r: (-len(r.host + r.path), r.verdict != "block", r)
    ):
        if rule.verdict not in ("allow", "block"):
            raise ValueError(f"a rule must allow or block, not {rule.verdict!r}")
        host_matches = (F.col("host") == rule.host) | F.col("host").endswith(
            f".{rule.host}"
        )
        name = F.lit(rule.host + rule.path)
        verdict = F.lit(rule.verdict)
        outcome = F.struct(name.alias("name"), verdict.alias("verdict"))
        matches.append(
            F.when(host_matches & F.col("path").startswith(rule.path), outcome)
        )
    return F.coalesce(
        *matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )


def _lexical_features() -> list[Column]:
    url = F.col("url")
    host = F.col("host")
    path = F.col("path")
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)

    def count_matches(text: Column, pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    return [
        *(F.length(part) for part in (url, host, path, query)),
        *(
            count_matches(part, "[0-9]") / F.greatest(F.length(part), F.lit(1))
            for part in (url, host)
        ),
        *(entropy(part) for part in (url, host)),
        count_matches(path, "[^/]+"),
        count_matches(host, r"\."),
        count_matches(host, "-"),
        count_matches(query, "[^&;]+"),
        count_matches(query, "=[^&;]"),
        count_matches(url, "[%@]"),
    ]


def _suffix_hashes() -> list[Column]:
    """Hash the host's last one, two and three labels, and the path's file extension."""
    suffixes = [F.substring_index("host", ".", -n_labels) for n_labels in (1, 2, 3)]
    suffixes.append(F.regexp_extract("path", r"\.([^./]*)$", 1))
    return [F.xxhash64(F.lit(kind), suffix) for kind, suffix in enumerate(suffixes)]


def _count_seen_and_blocked(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count("*").alias("n_seen"), F.sum("blocked").alias("n_blocked")
    )


def _with_features(
    urls: DataFrame, suffix_stats: DataFrame, blocked_share: float
) -> DataFrame:
    """Add ``features``: lexical features, then each suffix's log count and smoothed block rate."""
    join_keys = [name for name in ("suffix", "fold") if name in suffix_stats.columns]
    n_seen = F.zeroifnull("n_seen")
    n_blocked = F.zeroifnull("n_blocked")
    block_rate = (n_blocked + _PRIOR_EXAMPLES * blocked_share) / (
        n_seen + _PRIOR_EXAMPLES
    )
    urls = urls.withColumn("features", F.array(*_lexical_features()))
    for suffix in _suffix_hashes():
        urls = (
            urls.withColumn("suffix", suffix)
            .join(F.broadcast(suffix_stats), join_keys, "left")
            .withColumn(
                "features", F.concat("features", F.array(F.log1p(n_seen), block_rate))
            )
            .drop("n_seen", "n_blocked")
        )
    return urls.withColumn("features", array_to_vector(F.col("features")))
