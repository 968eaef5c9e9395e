"""Small synthetic corpora for the tests."""

import random
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.build import table

WORDS = [
    "".join(parts)
    for parts in product("bdfklmnprst", ("a", "ou", "é"), "lnrs", ("", "ing"))
]

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row digest keeper node words tokens score probability is_sampled n_lines n_dropped sender "
    "dropped hash shard features suffix fold host rule rank tree block start length offset grade "
    "level_0 rate labels n_words n_bytes fingerprint _part _place"
).split()


def prose(seed, words: int = 120) -> str:
    """Generate random text that is deterministic for a given seed."""
    return " ".join(random.Random(seed).choices(WORDS, k=words))


def replace_random_words(text: str, seed, n_edits: int) -> str:
    """Replace `n_edits` randomly chosen words in the text with new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t "),
    (4, "one"),
    (5, prose("repeated")),
    (5, prose("repeated")),
    (5, prose("same id")),
    (None, prose("no id")),
    (-(2**63), "Ünïcode İ K 汽车 🚕 é\r\n$$$ <|endoftext|> it's 12"),
    (2**63 - 1, prose("long", 60_000)),
]


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a DataFrame from (doc_id, text) pairs, with extra columns to test name collisions."""
    return with_conflicting_columns(table(spark, "doc_id long, text string", rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("kept")))
