"""Line-level deduplication across documents using a sharded perfect-hash index."""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from camtally.arguments import require_positive
from camtally.llm.hashing import lengths_to_offsets, parent_indices, places
from camtally.llm.perfect_hash import CountTable
from camtally.llm.texts import clean_text, split_batches
from camtally.operators.joins import fits_broadcast, lookup_join
from camtally.sources.workspace import (
    materialize,
    materialize_narrow,
    materialize_with_cleanup,
)

SHARD_LINES = 1 << 17
PROBES_PER_TASK = 1 << 20

_RESULTS = ("text", "n_lines", "n_dropped")


@dataclass(frozen=True)
class LineIndex:
    """Index of line keys found in at least ``floor`` documents, one ``CountTable`` per ``shard``."""

    shards: DataFrame
    n_shards: int
    floor: int


def build_line_index(
    docs: DataFrame, min_documents: int = 2, shard_lines: int = SHARD_LINES
) -> LineIndex:
    """Build an index of each distinct line's document frequency, using 13 bytes per line.

    Texts are split on line feeds. A line's key is the line with surrounding ASCII whitespace
    stripped and A-Z lowercased; blank lines have no key. Only 128-bit key hashes are shuffled,
    after map-side aggregation. Keys found in fewer than ``min_documents`` documents are not stored,
    since a lookup miss implies that. Every row counts as a document, including duplicates.
    """
    require_positive("floor", min_documents)
    require_positive("shard_lines", shard_lines)
    n_shards = 1

    def build_shards() -> DataFrame:
        nonlocal n_shards
        texts = docs.select(clean_text("text").alias("text"))
        keys = texts.mapInArrow(
            _distinct_keys_per_document, "hash long, fingerprint long"
        )
        counts = (
            keys.groupBy("hash", "fingerprint")
            .count()
            .filter(F.col("count") >= min_documents)
        )
        counts = materialize_narrow(counts, "line-counts")
        n_shards = max(1, math.ceil(counts.count() / shard_lines))
        sharded = counts.withColumn("shard", F.pmod("hash", F.lit(n_shards)))
        return sharded.groupBy("shard").applyInArrow(
            _build_shard_row, f"shard long, {CountTable.SCHEMA}"
        )

    shards = materialize_with_cleanup(docs.sparkSession, build_shards, "line-index")
    return LineIndex(shards, n_shards, min_documents)


def drop_repeated_lines(
    docs: DataFrame, index: LineIndex, min_documents: int
) -> DataFrame:
    """Remove from ``text`` every line whose key appears in at least ``min_documents`` documents.

    All rows are kept, with ``n_lines`` (the original line count) and ``n_dropped`` added. Remaining
    lines are unchanged. An index within the broadcast limit is probed map-side, without a shuffle.
    Otherwise probes are shuffled to the shards and the hits are joined back, with the same result.

    Null or empty text counts as one blank line and is returned empty, as is a text whose lines are
    all dropped. Long texts are not truncated and null IDs pass through. Existing ``n_lines`` and
    ``n_dropped`` columns are overwritten and others are preserved. Empty input gives empty output.
    """
    if min_documents < index.floor:
        raise ValueError(
            f"the index lacks the lines of fewer than {index.floor} documents"
        )
    rows = docs.drop("n_lines", "n_dropped").select(
        F.struct("*").dropFields("text").alias("row"), clean_text("text").alias("text")
    )
    probe_index = (
        _probe_broadcast_index if fits_broadcast(index.shards) else _probe_sharded_index
    )
    return probe_index(rows, index, min_documents).select("row.*", *_RESULTS)


class _LineBatch:
    """A batch of texts split into lines, with hash keys for the non-blank lines."""

    def __init__(self, texts: pa.Array):
        self.of_text = [
            text.split(b"\n") for text in texts.cast(pa.large_binary()).to_pylist()
        ]

    def keys(self) -> pa.RecordBatch:
        """Hash the non-blank lines. ``owner`` is the text index and ``line`` the index within it."""
        keys = [line.strip().lower() for lines in self.of_text for line in lines]
        hash_halves = np.frombuffer(b"".join(map(xxh3_128_digest, keys)), "<i8")
        offsets = lengths_to_offsets([len(lines) for lines in self.of_text])
        columns = [
            parent_indices(offsets),
            places(offsets),
            hash_halves[::2],
            hash_halves[1::2],
        ]
        batch = pa.record_batch(columns, names=["owner", "line", "hash", "fingerprint"])
        return batch.filter(list(map(bool, keys)))

    def without(
        self, dropped: Iterable[Iterable[int]], rows: pa.Array
    ) -> pa.RecordBatch:
        """Build the output batch, given the line indices to drop from each text."""
        dropped = [set(indices) for indices in dropped]
        texts = [
            b"\n".join(line for i, line in enumerate(lines) if i not in indices)
            for lines, indices in zip(self.of_text, dropped)
        ]
        counts = (
            pa.array(map(len, groups), pa.int64()) for groups in (self.of_text, dropped)
        )
        columns = [rows, pa.array(texts, pa.string()), *counts]
        return pa.record_batch(columns, names=["row", *_RESULTS])


def _unpack_keys(keys: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return keys["hash"].to_numpy(), keys["fingerprint"].to_numpy()


def _distinct_keys_per_document(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        keys = pa.table(_LineBatch(batch["text"]).keys())
        distinct = keys.group_by(
            ["owner", "hash", "fingerprint"], use_threads=False
        ).aggregate([])
        yield from distinct.drop_columns("owner").to_batches()


def _build_shard_row(keys: pa.Table) -> pa.Table:
    table = CountTable.build(*_unpack_keys(keys), keys["count"].to_numpy())
    return pa.Table.from_pylist([{"shard": keys["shard"][0].as_py(), **table.as_row()}])


def _result_schema(rows: DataFrame):
    count_columns = dict.fromkeys(("n_lines", "n_dropped"), F.lit(None).cast("long"))
    return rows.select("row", "text").withColumns(count_columns).schema.toNullable()


def _probe_broadcast_index(
    rows: DataFrame, index: LineIndex, min_documents: int
) -> DataFrame:
    shard_rows = {row.pop("shard"): row for row in index.shards.toArrow().to_pylist()}
    broadcast_shards = rows.sparkSession.sparkContext.broadcast(shard_rows)
    n_shards = index.n_shards

    def drop_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = {
            shard: CountTable(**row) for shard, row in broadcast_shards.value.items()
        }
        for batch in split_batches(batches):
            lines = _LineBatch(batch["text"])
            keys = lines.keys()
            hashes, fingerprints = _unpack_keys(keys)
            counts = np.zeros(len(keys), np.int64)
            for shard, table in tables.items():
                in_shard = hashes % n_shards == shard
                counts[in_shard] = table.counts(
                    hashes[in_shard], fingerprints[in_shard]
                )
            hits = keys.filter(counts >= min_documents)
            split_points = np.searchsorted(
                hits["owner"].to_numpy(), np.arange(1, len(batch))
            )
            dropped = np.split(hits["line"].to_numpy(), split_points)
            yield lines.without((indices.tolist() for indices in dropped), batch["row"])

    return rows.mapInArrow(drop_lines, _result_schema(rows))


def _probe_sharded_index(
    rows: DataFrame, index: LineIndex, min_documents: int
) -> DataFrame:
    """Probe the index with a salted cogroup.

    Each shard is replicated once per ``PROBES_PER_TASK`` probes to avoid skew from frequent lines.
    """

    def build_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            keys = _LineBatch(batch["text"]).keys()
            yield keys.set_column(0, "sender", batch["sender"].take(keys["owner"]))

    def probe_shard(probes: pa.Table, shard: pa.Table) -> pa.Table:
        [shard_row] = shard.drop_columns(["shard", "part"]).to_pylist()
        counts = CountTable(**shard_row).counts(*_unpack_keys(probes))
        return probes.filter(counts >= min_documents).select(["sender", "line"])

    def drop_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            dropped = (indices or () for indices in batch["dropped"].to_pylist())
            yield _LineBatch(batch["text"]).without(dropped, batch["row"])

    def find_hits() -> DataFrame:
        schema = "sender binary, line long, hash long, fingerprint long"
        probes = keyed_rows.select("sender", "text").mapInArrow(build_probes, schema)
        shard = F.pmod("hash", F.lit(index.n_shards))
        probes = materialize(probes.withColumn("shard", shard), "probes")
        salt_counts = probes.groupBy("shard").agg(
            F.ceil(F.count("*") / PROBES_PER_TASK).alias("parts")
        )
        salt_counts = materialize(
            salt_counts.join(index.shards, "shard", "left_semi"), "loads"
        )
        salt = F.pmod(F.xxhash64("sender", "line", F.spark_partition_id()), "parts")
        salted_probes = lookup_join(probes, salt_counts, "shard").withColumn(
            "part", salt
        )
        all_salts = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
        replicas = index.shards.join(salt_counts, "shard").withColumn("part", all_salts)
        probe_groups = salted_probes.drop("parts").groupBy("shard", "part")
        shard_groups = replicas.drop("parts").groupBy("shard", "part")
        hits = probe_groups.cogroup(shard_groups).applyInArrow(
            probe_shard, "sender binary, line long"
        )
        return hits.groupBy("sender").agg(F.collect_set("line").alias("dropped"))

    doc_key = F.md5(F.concat(F.format_string("%s ", "row.doc_id"), "text"))
    keyed_rows = rows.withColumn("sender", F.unhex(doc_key))
    hits = materialize_with_cleanup(rows.sparkSession, find_hits, "repeated-lines")
    return keyed_rows.join(hits, "sender", "left").mapInArrow(
        drop_lines, _result_schema(rows)
    )
