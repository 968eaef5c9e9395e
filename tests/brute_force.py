"""Brute-force reference implementations for logic that has no reference SQL."""

from collections.abc import Iterable


def find_connected_components(edges: Iterable[tuple]) -> set[frozenset]:
    """Return the connected components that contain at least two nodes."""
    components = {}
    for src, dst in edges:
        if src != dst:
            merged = components.get(src, frozenset([src])) | components.get(
                dst, frozenset([dst])
            )
            components.update(dict.fromkeys(merged, merged))
    return set(components.values())


def is_one_edit_apart(left: str, right: str) -> bool:
    """Return whether two strings differ by exactly one insertion, deletion or substitution."""
    short, long = sorted((left, right), key=len)
    prefix_len = next(
        (i for i, (a, b) in enumerate(zip(short, long)) if a != b), len(short)
    )
    return (
        short != long
        and long[prefix_len + 1 :] == short[prefix_len + (len(short) == len(long)) :]
    )


def fit_isotonic(totals: list[int], weights: list[int]) -> list[float]:
    """Fit non-decreasing rates by least-squares isotonic regression, using the max-min formula."""
    size = len(totals)

    def pooled_rate(start, end):
        return sum(totals[start : end + 1]) / sum(weights[start : end + 1])

    return [
        max(
            min(pooled_rate(start, end) for end in range(i, size))
            for start in range(i + 1)
        )
        for i in range(size)
    ]


def area_under_roc(scores_and_labels: list[tuple[float, bool]]) -> float:
    """Return ROC AUC: the probability that a positive outscores a negative, ties counting half."""
    positives = [score for score, is_positive in scores_and_labels if is_positive]
    negatives = [score for score, is_positive in scores_and_labels if not is_positive]
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return u_statistic / (len(positives) * len(negatives))
