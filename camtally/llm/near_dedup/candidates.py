"""Candidate generation: partition texts that share a sketch key into cells of bounded size.

Each distinct text is a ``node``. Nodes that share a key form a bucket whose ``leader`` is its lowest
node, and all buckets with the same leader form a candidate group. Most groups fit in one cell. An
oversized group is split into overlapping cells, which connects a large cluster of near duplicates
in linear work. Exact prefix filtering resolves the remaining components, so no edge is missed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from camtally.llm.near_dedup.alignment import EDGE_SCHEMA, find_cell_edges
from camtally.llm.near_dedup.prefixes import select_prefix_shingles
from camtally.llm.near_dedup.sketch import OrderMinHash
from camtally.operators.components import connected_components
from camtally.operators.joins import broadcast_if_small, lookup_join
from camtally.session import get_shuffle_partitions
from camtally.sources.workspace import materialize_narrow

# A text uses one extra cell slot per this many words. The ``seats`` column holds its slot count.
WORDS_PER_SLOT = 4096


def build_candidate_groups(node_keys: DataFrame) -> DataFrame:
    """Return the members of each ``leader``'s group, given ``key``, ``node`` and ``seats`` rows."""
    leader = F.when(F.count("*") > 1, F.min("node"))
    members = _with_group_aggregate(node_keys, "key", leader, "leader")
    return materialize_narrow(
        members.select("leader", "node", "seats").distinct(), "members"
    )


def find_linked_components(
    members: DataFrame, texts: DataFrame, sketch: OrderMinHash, slots_per_cell: int
) -> DataFrame:
    """Return each linked ``node``'s ``component``. ``texts`` holds the members' words and keys."""

    def find_edges(cells: DataFrame) -> DataFrame:
        n_partitions = get_shuffle_partitions(cells.sparkSession)
        cell_texts = cells.join(texts, "node").repartition(n_partitions, "cell")
        edges = cell_texts.groupBy("cell").applyInArrow(
            lambda cell: find_cell_edges(cell, sketch), EDGE_SCHEMA
        )
        return materialize_narrow(edges, "links")

    cell_counts = members.groupBy("leader").agg(
        _num_cells(F.col("seats"), slots_per_cell).alias("parts")
    )
    oversized = materialize_narrow(cell_counts.filter("parts > 1"), "crowded")
    edges = find_edges(
        _assign_overlapping_cells(lookup_join(members, oversized, "leader", "left"))
    )
    components = connected_components(edges, "left", "right")
    if oversized.isEmpty():
        return components

    component_lookup = broadcast_if_small(components)

    def with_component(df: DataFrame) -> DataFrame:
        component = F.coalesce("component", "node")
        joined = df.join(component_lookup, "node", "left").withColumn(
            "component", component
        )
        return materialize_narrow(joined, "labelled")

    oversized_members = with_component(
        lookup_join(members, oversized, "leader", "left_semi")
    )
    oversized_members = _with_group_aggregate(
        oversized_members,
        "leader",
        F.when(_has_multiple_components(), True),
        "is_unsettled",
    )
    unresolved = materialize_narrow(
        oversized_members.select("node").distinct(), "unsettled"
    )
    prefixes = with_component(
        select_prefix_shingles(
            texts.join(broadcast_if_small(unresolved), "node"), sketch
        )
    )
    candidates = with_component(
        build_candidate_groups(_filter_candidate_prefixes(prefixes, sketch))
    )
    extra_edges = find_edges(_assign_tiles(candidates, slots_per_cell))
    return connected_components(edges.union(extra_edges), "left", "right")


def _num_cells(slots: Column, slots_per_cell: int) -> Column:
    return F.ceil(F.sum(slots) / slots_per_cell)


def _hash_bucket(n_buckets: Column, seed: int) -> Column:
    return F.pmod(F.xxhash64("leader", "node", F.lit(seed)), n_buckets)


def _assign_overlapping_cells(members: DataFrame) -> DataFrame:
    """Hash each member to up to two of its group's ``parts`` cells, so that the cells overlap."""
    n_cells = F.coalesce("parts", F.lit(1))
    cells = F.array(
        *(F.xxhash64("leader", _hash_bucket(n_cells, seed)) for seed in (0, 1))
    )
    cell = F.explode(F.array_distinct(cells)).alias("cell")
    return members.select("node", F.col("node").alias("component"), cell)


def _with_group_aggregate(
    df: DataFrame, group_col: str, agg_expr: Column, output_col: str
) -> DataFrame:
    """Add a per-group aggregate, dropping groups where it is null. Group keys may be skewed."""
    aggregates = df.groupBy(group_col).agg(agg_expr.alias(output_col)).dropna()
    return lookup_join(df, materialize_narrow(aggregates, output_col), group_col)


def _has_multiple_components() -> Column:
    """Return an aggregate expression that is true if a group spans multiple components."""
    return F.min("component") != F.max("component")


def _filter_candidate_prefixes(prefixes: DataFrame, sketch: OrderMinHash) -> DataFrame:
    """Keep rows whose key spans components and that could match the shortest text with that key."""
    shared = _with_group_aggregate(
        prefixes, "key", F.when(_has_multiple_components(), F.min("size")), "shortest"
    )
    can_match = F.col("room") >= sketch.matches_needed(F.col("size"), F.col("shortest"))
    return materialize_narrow(
        shared.filter(can_match).select("key", "node", "seats"), "hopeful"
    )


def _assign_tiles(members: DataFrame, slots_per_cell: int) -> DataFrame:
    """Assign cells so that any two members of a group in different components share a cell.

    Each group is split into blocks, with those of its largest component last. A cell pairs two
    blocks, but never two from that component, so work scales with the number of members outside it.
    """
    component_sizes = members.groupBy("leader", "component").agg(
        F.sum("seats").alias("seats")
    )
    layouts = component_sizes.groupBy("leader").agg(
        F.max(F.struct("seats", "component"))["component"].alias("largest"),
        F.ceil(F.max("seats") / slots_per_cell).alias("inner"),
        F.ceil((F.sum("seats") - F.max("seats")) / slots_per_cell).alias("outer"),
    )
    n_inner, n_outer = F.col("inner"), F.col("outer")
    in_largest = F.col("component") == F.col("largest")
    block = F.when(in_largest, n_outer + _hash_bucket(n_inner, 0)).otherwise(
        _hash_bucket(n_outer, 0)
    )
    paired_blocks = F.sequence(
        F.lit(0), F.when(in_largest, n_outer).otherwise(n_outer + n_inner) - 1
    )
    cells = F.transform(
        paired_blocks,
        lambda other: F.xxhash64("leader", F.sort_array(F.array(block, other))),
    )
    layouts = materialize_narrow(layouts.filter(n_outer > 0), "layouts")
    members_with_layout = lookup_join(members, layouts, "leader")
    return members_with_layout.select(
        "node", "component", F.explode(cells).alias("cell")
    )
