"""Checks for spelling variants and misspellings of item names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from camtally.functions.text import normalize_key
from camtally.model import ITEM
from camtally.operators.components import connected_components
from camtally.operators.edits import find_single_edit_pairs
from camtally.operators.joins import lookup_join
from camtally.sources.workspace import materialize

ROW_COUNT = "row_count"


def count_item_names(detections: DataFrame) -> DataFrame:
    """Count rows per non-null item name, including duplicates."""
    return (
        detections.dropna(subset=ITEM).groupBy(ITEM).agg(F.count("*").alias(ROW_COUNT))
    )


def most_frequent_name() -> Column:
    """Return an aggregate selecting the name with the most rows, or the smallest name on a tie."""
    return F.min(F.struct(-F.col(ROW_COUNT), ITEM))[ITEM]


def find_name_variants(detections: DataFrame) -> DataFrame:
    """Return names that differ from another only in case, spaces, hyphens or underscores."""
    names = materialize(
        count_item_names(detections).withColumn("folded_name", normalize_key(ITEM)),
        "names",
    )
    return _with_cluster_stats(names, "folded_name", "usual_name").select(
        ITEM, "folded_name", ROW_COUNT, "usual_name"
    )


def cluster_misspellings(detections: DataFrame) -> DataFrame:
    """Cluster names connected by single edits and map each to its cluster's most frequent name."""
    nodes = count_item_names(detections).withColumn(
        "node", F.monotonically_increasing_id()
    )
    names = materialize(nodes, "names")
    clusters = connected_components(
        find_single_edit_pairs(names, "node", ITEM), "source", "target"
    )
    return _with_cluster_stats(
        names.join(clusters, "node"), "component", "standard_name"
    ).select(ITEM, ROW_COUNT, "standard_name", "family_size")


def _with_cluster_stats(
    names: DataFrame, cluster_col: str, output_col: str
) -> DataFrame:
    """Add each cluster's most frequent name and ``family_size``, dropping singleton clusters."""
    stats = names.groupBy(cluster_col).agg(
        most_frequent_name().alias(output_col), F.count("*").alias("family_size")
    )
    return lookup_join(
        names, materialize(stats.filter("family_size > 1"), "families"), cluster_col
    )
