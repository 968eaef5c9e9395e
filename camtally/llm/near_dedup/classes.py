"""Cluster the exact and near duplicates in a corpus and keep one document per cluster."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from camtally.arguments import require_positive
from camtally.llm.hashing import lengths_to_offsets, hash_words
from camtally.llm.near_dedup.candidates import (
    WORDS_PER_SLOT,
    find_linked_components,
    build_candidate_groups,
)
from camtally.llm.near_dedup.sketch import OrderMinHash
from camtally.llm.texts import (
    clean_text,
    to_list_array,
    split_batches,
    select_clean_text,
)
from camtally.operators.dedup import keep_lowest
from camtally.operators.joins import broadcast_if_small, lookup_join
from camtally.sources.workspace import (
    reduce_output_partitions,
    materialize,
    materialize_narrow,
    materialize_with_cleanup,
)

SLOTS_PER_CELL = 256


def near_duplicate_classes(
    docs: DataFrame,
    sketch: OrderMinHash = OrderMinHash(),
    cell_seats: int = SLOTS_PER_CELL,
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``class_size`` for each row of ``docs``.

    Two documents are linked if their texts are equal, or if they share a ``sketch`` key and their
    alignment meets its threshold. A class is a connected component, identified by its lowest id.
    ``cell_seats`` limits how many texts a task compares at once and does not affect the result.

    Null text is treated as empty. Texts with no words are linked only to exact duplicates, and
    long texts are not truncated. Repeated rows count as duplicates. A row with a null id is
    clustered normally, but ``class_id`` is null only if every id in the class is null. Extra
    columns are ignored, and empty input produces empty output.
    """

    def build_classes() -> DataFrame:
        digests, classes = _classify(docs, sketch, cell_seats)
        duplicates = classes.filter("class_size > 1").select(
            "digest", "keeper.doc_id", "class_size"
        )
        duplicates = materialize_narrow(
            duplicates.withColumnRenamed("doc_id", "class_id"), "shared"
        )
        classified = lookup_join(digests, duplicates, "digest", "left").fillna(
            {"class_size": 1}
        )
        class_id = F.coalesce("class_id", "doc_id").alias("class_id")
        return classified.select("doc_id", class_id, "class_size")

    return materialize_with_cleanup(docs.sparkSession, build_classes, "classes")


def drop_near_duplicates(
    docs: DataFrame,
    sketch: OrderMinHash = OrderMinHash(),
    cell_seats: int = SLOTS_PER_CELL,
) -> DataFrame:
    """Keep exactly one row, with the lowest id, from each of the ``near_duplicate_classes``.

    All columns are preserved, regardless of name. Ties are broken by row contents. Texts are
    shuffled at most once, and only if a row is repeated or there are too many rows to drop for a
    broadcast join.
    """

    def find_duplicates() -> DataFrame:
        digests, classes = _classify(docs, sketch, cell_seats)
        representatives = classes.filter("digest = keeper.digest").select(
            F.col("keeper").alias("identity"), F.lit(True).alias("stays")
        )
        key_counts = digests.groupBy(_row_key(F.col("doc_id"), F.col("digest"))).count()
        flagged = key_counts.join(representatives, "identity", "left").fillna(
            {"stays": False}
        )
        return reduce_output_partitions(flagged.filter("NOT stays OR count > 1"))

    duplicates = materialize_with_cleanup(docs.sparkSession, find_duplicates, "surplus")
    row_key = _row_key(F.col("doc_id").cast("long"), _digest(clean_text("text")))
    keyed_docs = docs.select(F.struct("*").alias("row"), row_key)
    if not duplicates.filter("count > 1").isEmpty():
        keyed_docs = keep_lowest(
            keyed_docs, "identity", F.to_json(F.col("row").dropFields("text"))
        )
    keys_to_drop = broadcast_if_small(duplicates.filter("NOT stays").select("identity"))
    return keyed_docs.join(keys_to_drop, "identity", "left_anti").select("row.*")


def _digest(text: Column) -> Column:
    return F.unhex(F.md5(text))


def _row_key(doc_id: Column, digest: Column) -> Column:
    """Build the composite row key. Using a struct keeps joins null-safe when the id is null."""
    return F.struct(doc_id.alias("doc_id"), digest.alias("digest")).alias("identity")


def _classify(
    docs: DataFrame, sketch: OrderMinHash, cell_seats: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``digest``, and each digest's ``keeper`` row key and ``class_size``."""
    require_positive("cell_seats", cell_seats)
    texts = select_clean_text(docs).withColumn("digest", _digest(F.col("text")))
    row_key = _row_key(F.col("doc_id"), F.col("digest"))
    schema = "doc_id long, digest binary, seats long, keys array<long>"
    sketches = materialize(
        texts.mapInArrow(lambda batches: _compute_sketches(batches, sketch), schema),
        "rows",
    )

    distinct_texts = sketches.groupBy("digest", "seats", "keys").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
    )
    indexed = reduce_output_partitions(distinct_texts).withColumn(
        "node", F.monotonically_increasing_id()
    )
    nodes = materialize(indexed, "nodes")
    members = build_candidate_groups(
        nodes.select("node", "seats", F.explode("keys").alias("key"))
    )

    candidates = _with_words(
        nodes.join(members.select("node").distinct(), "node"), texts
    )
    components = broadcast_if_small(
        find_linked_components(members, candidates, sketch, cell_seats)
    )

    linked_nodes = materialize_narrow(
        nodes.drop("keys").join(components, "node"), "linked"
    )
    representative = F.min(F.struct(F.isnull("doc_id"), row_key))["identity"]
    clusters = linked_nodes.groupBy("component").agg(
        representative.alias("keeper"), F.sum("copies").alias("class_size")
    )
    clustered_nodes = lookup_join(
        linked_nodes, materialize_narrow(clusters, "groups"), "component"
    )
    isolated_nodes = nodes.join(components, "node", "left_anti").select(
        "digest", row_key, "copies"
    )
    classes = clustered_nodes.select("digest", "keeper", "class_size").union(
        isolated_nodes
    )
    return sketches.select("doc_id", "digest"), classes


def _with_words(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Add ``words`` to each node, taken from its source row with the lowest id.

    Source rows are selected by a semi join on an eight-byte hash. If the hashes can be broadcast,
    no other text is shuffled. Otherwise, heavily repeated rows are spread across many tasks.
    """
    nodes = materialize_narrow(nodes, "wanted")
    row_hash = F.xxhash64("doc_id", "digest").alias("tag")
    matched = lookup_join(
        texts.select(row_hash, "digest", "text"),
        nodes.select(row_hash),
        "tag",
        "left_semi",
    )
    words = matched.drop("tag").mapInArrow(_words, "digest binary, words array<int>")
    nodes_with_words = words.dropDuplicates(["digest"]).join(
        nodes.hint("merge"), "digest"
    )
    return materialize(
        nodes_with_words.select("node", "seats", "keys", "words"), "words"
    )


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], sketch: OrderMinHash
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words, offsets = hash_words(batch["text"])
        keys = sketch.keys(*sketch.shingles(words, offsets))
        lengths = np.diff(offsets)
        yield (
            batch.drop_columns("text")
            .append_column("seats", pa.array(lengths // WORDS_PER_SLOT + 1))
            .append_column(
                "keys",
                to_list_array(
                    keys.ravel(), lengths_to_offsets((lengths > 0) * sketch.n_keys)
                ),
            )
        )


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words, offsets = hash_words(batch["text"])
        yield batch.drop_columns("text").append_column(
            "words", to_list_array(words.view("i4"), offsets)
        )
