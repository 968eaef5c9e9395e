import random
from collections import Counter

import numpy as np
import pytest

from camtally.llm import line_dedup
from camtally.llm.line_dedup import build_line_index, drop_repeated_lines
from camtally.llm.perfect_hash import CountTable
from tests.compare import assert_rows_equal, get_physical_plan
from tests.llm.corpus import EDGE_CASE_ROWS, documents

LINES = [
    "Menu",
    " MENU\t\r",
    "menu\x0b",
    "\xa0menu",
    "É",
    "é",
    "",
    "  ",
    *map(str, range(150)),
]
ROWS = [
    *EDGE_CASE_ROWS,
    *(
        (100 + n, "\n".join(random.Random(n).choices(LINES, k=n % 12)))
        for n in range(80)
    ),
    *((200 + n, f"Accept cookies\nown {n}\n") for n in range(60)),
    (300, "echo\n" * 9),
]


def reference_line_dedup(rows, min_documents):
    doc_lines = [(doc_id, (text or "").encode().split(b"\n")) for doc_id, text in rows]
    doc_frequencies = Counter(
        key
        for _, lines in doc_lines
        for key in {line.strip().lower() for line in lines}
    )
    del doc_frequencies[b""]
    for doc_id, lines in doc_lines:
        retained_lines = [
            line
            for line in lines
            if doc_frequencies[line.strip().lower()] < min_documents
        ]
        yield doc_id, b"\n".join(retained_lines).decode(), len(lines), len(lines) - len(
            retained_lines
        ), "kept"


@pytest.fixture(scope="module")
def index(spark):
    return build_line_index(documents(spark, ROWS), shard_lines=20)


def check_line_dedup(spark, index, min_documents):
    deduplicated_df = drop_repeated_lines(documents(spark, ROWS), index, min_documents)
    actual_df = deduplicated_df.select(
        "doc_id", "text", "n_lines", "n_dropped", "sender"
    )
    assert_rows_equal(actual_df, reference_line_dedup(ROWS, min_documents))
    return get_physical_plan(deduplicated_df)


@pytest.mark.parametrize("size", [1, 2, 65, 50_000])
def test_count_table_is_minimal_perfect_hash_and_returns_zero_for_unknown_keys(size):
    rng = np.random.default_rng(size)
    hashes, fingerprints = rng.integers(-(2**63), 2**63, (2, size))
    hashes[-1] = hashes[0]
    counts = rng.integers(1, 2**33, size)
    row = CountTable.build(hashes, fingerprints, counts).as_row()
    count_table = CountTable(**row)
    assert sorted(count_table.slots(hashes, fingerprints)) == list(range(size))
    assert (
        count_table.counts(hashes, fingerprints) == np.minimum(counts, 2**32 - 1)
    ).all()
    assert not count_table.counts(hashes, fingerprints ^ 1).any()
    assert len(row["bits"]) <= size / 2 + 64


@pytest.mark.parametrize("min_documents", [2, 4])
def test_index_is_reusable_across_thresholds_without_shuffle(
    spark, index, min_documents
):
    assert index.n_shards > 3
    assert "Exchange" not in check_line_dedup(spark, index, min_documents)


def test_deduplicates_lines_when_index_is_too_large_to_broadcast(
    spark, index, no_broadcast, monkeypatch
):
    monkeypatch.setattr(line_dedup, "PROBES_PER_TASK", 25)
    assert "Broadcast" not in check_line_dedup(spark, index, 3)


def test_rejects_threshold_below_index_minimum(spark, index):
    with pytest.raises(ValueError, match="fewer than 2"):
        drop_repeated_lines(documents(spark, []), index, 1)
