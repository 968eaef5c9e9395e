import random
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from camtally.llm import tokenizing
from camtally.llm.token_counts import count_tokens
from camtally.llm.tokenizing import Encoder, tokenizer_path
from tests.compare import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
# Synthetic fragments covering edge cases in normalizers, pre-tokenizers and special tokens.
TEXT_FRAGMENTS = [
    *(" ", "  ", "\n", "\x0b", "\x1c", "\x1f", "\x85", "\xa0", "\u3000", "\x00"),
    *(
        "the",
        "ing",
        "'s",
        "'",
        "'LL",
        "12",
        "!",
        "...",
        "e",
        "\u0301",
        "\u0323",
        "İ",
        "ΑΣ",
        "ß",
    ),
    *(
        "汽车",
        "，",
        "🚕",
        "\u1100",
        "\u1161",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "<|",
        "|>",
    ),
    *("The", "É", "ÿ", "µ", ",", "_", "=", "\u0338"),
]


@cache
def library(name):
    return Tokenizer.from_file(tokenizer_path(name))


@cache
def encoder(name):
    return Encoder(Path(tokenizer_path(name)).read_text(encoding="utf-8"))


def reference_token_ids(text, name=WORD_BPE):
    return library(name).encode(text or "", add_special_tokens=False).ids


def encode_texts(texts, name=WORD_BPE):
    ids, offsets = encoder(name).encode(pa.array(texts))
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


def reference_token_counts(rows, name=WORD_BPE):
    return [
        (n, len((text or "").encode()), len(reference_token_ids(text, name)))
        for n, text in rows
    ]


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text()).map("".join), min_size=1
    )
)
def test_encoder_matches_reference_tokenizer(name, texts):
    assert encoder(name).encodes_by_word == (name == WORD_BPE)
    assert encode_texts(texts, name) == [
        reference_token_ids(text, name) for text in texts
    ]


def test_full_word_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", 100)
    for text in map(prose, range(6)):
        assert encode_texts([text]) == [reference_token_ids(text)]


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
def test_chunked_counts_match_full_text_counts(spark, name):
    rows = [
        (n, "".join(random.Random(n).choices(TEXT_FRAGMENTS, k=n))) for n in range(600)
    ]
    counts_df = count_tokens(documents(spark, rows), tokenizer_path(name), 100, 40)
    assert_rows_equal(
        counts_df.select("doc_id", "n_bytes", "n_tokens"),
        reference_token_counts(rows, name),
    )
    assert counts_df.filter("n_chunks > 5 AND overlap_chars = 40").count() > 300


def test_chunk_overlap_grows_only_when_needed(spark):
    text_with_long_word = f"{prose(2, 200)} {'ab' * 130} {prose(3, 200)}"
    rows = [(1, prose(1, 400)), (2, text_with_long_word), (3, "ab" * 900)]
    counts_df = count_tokens(documents(spark, rows), tokenizer_path(WORD_BPE), 120, 50)
    assert_rows_equal(
        counts_df.select("doc_id", "n_bytes", "n_tokens"), reference_token_counts(rows)
    )
    chunking_df = counts_df.selectExpr("doc_id", "overlap_chars", "n_chunks > 1")
    assert_rows_equal(chunking_df, [(1, 50, True), (2, 400, True), (3, 3200, False)])


def test_counts_tokens_for_each_edge_case_row(spark):
    rows = [*EDGE_CASE_ROWS, EDGE_CASE_ROWS[-1], (None, " " * 20_000)]
    counts_df = count_tokens(documents(spark, rows), tokenizer_path(WORD_BPE))
    assert_rows_equal(
        counts_df.select("doc_id", "n_bytes", "n_tokens"), reference_token_counts(rows)
    )
