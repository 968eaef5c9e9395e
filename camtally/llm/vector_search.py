"""Exact maximum inner product search over a forest of bounded-size M-trees."""

import math
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from camtally.arguments import require_positive
from camtally.llm.hashing import lengths_to_offsets, parent_indices, places
from camtally.llm.mtree import MTree, BestFirstSearch
from camtally.llm.texts import to_list_array
from camtally.operators.dedup import keep_lowest
from camtally.operators.ranking import top_n
from camtally.operators.skew import salt
from camtally.session import get_shuffle_partitions
from camtally.sources.workspace import materialize

TREE_VECTORS = 16_384
PAGE_ENTRIES = 128
BLOCK_QUERIES = 4096

_ENTRY_SCHEMA = (
    "tree int, page long, child long, parent_distance double, radius double, "
    "vec_id long, vector array<long>"
)


@dataclass(frozen=True)
class Forest:
    """A vector index holding the materialized page ``entries`` of trees 0 to ``n_trees - 1``."""

    entries: DataFrame
    n_trees: int


def quantize(embeddings: DataFrame, scale: float) -> DataFrame:
    """Return ``vec_id`` and ``vector``, mapping each x in ``embedding`` to ``floor(scale * x)``.

    Rows with a null id, a null embedding, or a null or non-finite component are dropped. So are
    rows with a squared norm of at least 2^62, since their scores could overflow.
    """
    scaled = F.transform(
        "embedding", lambda component: component.cast("double") * scale
    )
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x)
    scaled_df = embeddings.select(F.col("vec_id").cast("long"), scaled.alias("vector"))
    valid_df = scaled_df.filter(F.isnotnull("vec_id") & (squared_norm < float(2**62)))
    return valid_df.withColumn(
        "vector", F.transform("vector", lambda value: F.floor(value))
    )


def build_forest(
    vectors: DataFrame,
    tree_vectors: int = TREE_VECTORS,
    page_entries: int = PAGE_ENTRIES,
) -> Forest:
    """Index quantized vectors, hash-partitioned by id into trees of about ``tree_vectors`` each.

    Hashing the id keeps a heavily duplicated vector from skewing any one tree. Duplicate ids are
    indexed once, keeping the lowest vector.
    """
    require_positive("tree_vectors", tree_vectors)
    require_positive("page_entries - 1", page_entries - 1)

    def build_tree(group: pa.Table) -> pa.Table:
        group = group.sort_by("vec_id")
        matrix = _to_matrix(group["vector"], _max_dimension(group["vector"]))
        tree = MTree.build(group["vec_id"].to_numpy(), matrix, page_entries)
        n_entries, dim = tree.vector.shape
        columns = {"tree": pa.repeat(group["tree"][0], n_entries), **vars(tree)}
        columns["vector"] = to_list_array(
            tree.vector.ravel(), np.arange(n_entries + 1) * dim
        )
        return pa.table(columns)

    n_trees = max(1, math.ceil(vectors.count() / tree_vectors))
    assigned_df = _deduplicate_by_id(vectors).withColumn(
        "tree", salt("vec_id", n_trees)
    )
    entries = (
        _repartition_by_key(assigned_df, "tree")
        .groupBy("tree")
        .applyInArrow(build_tree, _ENTRY_SCHEMA)
    )
    return Forest(materialize(entries, "forest"), n_trees)


def top_inner_products(
    forest: Forest,
    queries: DataFrame,
    k: int,
    exclude_self: bool = True,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return each quantized query's top ``k`` matches: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Queries are split into blocks, each block searches every tree, and the per-tree results are
    merged. The result is exact, with ties broken by ascending ``vec_id``. ``exclude_self`` skips
    the vector with the query's own id. A query with fewer than ``k`` candidates returns them all,
    and an empty forest returns no rows. Shorter vectors, including empty ones, are zero-padded.
    Queries are deduplicated by id, keeping the lowest vector. Extra columns are ignored.
    """
    require_positive("k", k)
    require_positive("block_queries", block_queries)

    def search_tree(entries: pa.Table, query_block: pa.Table) -> pa.Table:
        matches = np.empty((3, 0), np.int64)
        if len(entries) and len(query_block):
            dim = max(
                _max_dimension(entries["vector"]), _max_dimension(query_block["vector"])
            )
            query_ids = query_block["vec_id"].to_numpy()
            matrix = _to_matrix(query_block["vector"], dim)
            matches = BestFirstSearch(
                _load_tree(entries, dim), query_ids, matrix, k
            ).run(exclude_self)
        return pa.table(list(matches), names=["query_id", "vec_id", "score"])

    n_blocks = max(1, math.ceil(queries.count() / block_queries))
    blocks = _deduplicate_by_id(queries).select(
        _explode_range(forest.n_trees).alias("tree"),
        salt("vec_id", n_blocks).alias("block"),
        "*",
    )
    trees = forest.entries.withColumn("block", _explode_range(n_blocks))
    tree_groups, query_groups = (
        _repartition_by_key(df, "tree", "block").groupBy("tree", "block")
        for df in (trees, blocks)
    )
    candidates = tree_groups.cogroup(query_groups).applyInArrow(
        search_tree, "query_id long, vec_id long, score long"
    )
    top_df = top_n(candidates, "query_id", "vec_id", "score", k)
    return top_df.select("query_id", "rank", "vec_id", "score")


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    return keep_lowest(vectors.select("vec_id", "vector"), "vec_id", "vector")


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def _repartition_by_key(df: DataFrame, *key: str) -> DataFrame:
    """Repartition across all shuffle partitions, as these groups are compute-heavy for their size."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *key)


def _max_dimension(vectors: pa.ChunkedArray) -> int:
    return pc.max(pc.list_value_length(vectors)).as_py()


def _to_matrix(vectors: pa.ChunkedArray, dim: int) -> np.ndarray:
    offsets = lengths_to_offsets(pc.list_value_length(vectors).to_numpy())
    matrix = np.zeros((len(vectors), dim), np.int64)
    matrix[parent_indices(offsets), places(offsets)] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _load_tree(entries: pa.Table, dim: int) -> MTree:
    entries = entries.sort_by("page")
    *scalar_columns, vector = (entries[field.name] for field in fields(MTree))
    return MTree(
        *(column.to_numpy() for column in scalar_columns), _to_matrix(vector, dim)
    )
