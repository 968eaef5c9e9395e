from collections import Counter

import pytest
from pyspark.sql import functions as F

from camtally.operators.skew import find_hot_keys, salt, salted_count
from tests.build import table
from tests.compare import assert_rows_equal, rows_of

SKEWED_KEYS = (
    ["hot"] * 60 + [None] * 20 + ["warm"] * 10 + [f"cold {n}" for n in range(10)]
)


@pytest.fixture(scope="module")
def rows(spark):
    return table(spark, "id long, key string", enumerate(SKEWED_KEYS))


def test_hot_keys_strictly_exceed_min_share(rows):
    assert_rows_equal(find_hot_keys(rows, "key", 0.1), [("hot", 0.6), (None, 0.2)])


@pytest.mark.parametrize("share", [0, 1, -0.5])
def test_rejects_out_of_range_min_share(rows, share):
    with pytest.raises(ValueError, match="min_share"):
        find_hot_keys(rows, "key", share)


@pytest.mark.parametrize("splits", [1, 12])
@pytest.mark.parametrize("hot", [["hot"], ["warm", "absent"]])
def test_salted_counts_match_unsalted_counts(rows, hot, splits):
    counts = salted_count(rows, ["key"], F.col("key").isin(hot), "id", splits)
    assert_rows_equal(counts, Counter(SKEWED_KEYS).items())


def test_salt_is_deterministic_across_repartitioning(rows):
    salted = rows_of(rows.select("id", salt("id", 4)))
    assert rows_of(rows.repartition(7).select("id", salt("id", 4))) == salted
    assert {bucket for _, bucket in salted} == {0, 1, 2, 3}
