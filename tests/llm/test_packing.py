import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from camtally.llm.packing import (
    SequenceLimits,
    Piece,
    pack_pieces,
    pack_sequences,
    explode_segments,
)
from camtally.llm.tokenizing import tokenizer_path
from tests.build import table
from tests.compare import assert_rows_equal, get_physical_plan
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose
from tests.llm.test_token_counts import WORD_BPE, reference_token_ids


def examples(sizes):
    """Build one piece per (prompt token count, loss token count) pair."""
    return [
        Piece(n, n_prompt + n_loss, 0, np.arange(n_prompt + n_loss), n_prompt)
        for n, (n_prompt, n_loss) in enumerate(sizes)
    ]


@given(
    st.lists(st.tuples(st.integers(0, 30), st.integers(1, 30)), max_size=25),
    st.builds(SequenceLimits, *[st.integers(1, 20)] * 3),
    st.none() | st.integers(0, 3),
)
def test_respects_limits_and_packs_each_token_exactly_once(sizes, limits, max_padding):
    sequences = list(pack_pieces(examples(sizes), limits, max_padding))
    for sequence in sequences:
        usage = np.sum([piece.demand for piece in sequence], axis=0)
        assert (usage <= [limits.tokens, limits.segments, limits.loss_tokens]).all()
    pieces = sorted(sum(sequences, []), key=lambda piece: (piece.doc_id, piece.start))
    assert all(piece.ids[0] == piece.start for piece in pieces)
    packed_tokens = [
        (p.doc_id, t, t >= p.start + p.prompt_tokens) for p in pieces for t in p.ids
    ]
    assert packed_tokens == [
        (n, t, t >= n_prompt)
        for n, (n_prompt, n_loss) in enumerate(sizes)
        for t in range(n_prompt + n_loss)
    ]


def test_packs_long_prompts_with_long_answers():
    sequences = list(
        pack_pieces(
            examples([(10, 40)] * 20 + [(40, 10)] * 20), SequenceLimits(100, 4, 50)
        )
    )
    assert [[piece.prompt_tokens for piece in sequence] for sequence in sequences] == [
        [10, 40]
    ] * 20


@pytest.mark.parametrize(("max_padding", "least_use"), [(None, 0.985), (8, 0.997)])
def test_packing_efficiency_exceeds_minimum(max_padding, least_use):
    rng = random.Random(4)
    sizes = [(0, int(rng.lognormvariate(6.3, 1)) + 1) for _ in range(5000)]
    sequences = list(
        pack_pieces(examples(sizes), SequenceLimits(4096, 64, 4096), max_padding)
    )
    assert sum(map(sum, sizes)) / (4096 * len(sequences)) > least_use


def test_instruction_examples_are_not_split_and_prompts_are_excluded_from_loss(spark):
    # Synthetic prompts and answers.
    rows = [(n, prose(n, n % 9) or None, prose(-n, n % 7)) for n in range(60)]
    chats_df = table(spark, "doc_id long, question string, text string", rows)
    sequences_df = pack_sequences(
        chats_df, tokenizer_path(WORD_BPE), 2, SequenceLimits(128, 5, 48), "question"
    )
    assert "Exchange" not in get_physical_plan(sequences_df)
    expected = [
        (
            n,
            np.array([*prompt_ids, *answer_ids, 2], "<u4").tobytes(),
            len(answer_ids) + 1,
        )
        for n, prompt_ids, answer_ids in (
            (n, reference_token_ids(prompt), reference_token_ids(answer))
            for n, prompt, answer in rows
        )
    ]
    assert_rows_equal(
        explode_segments(sequences_df).select("doc_id", "token_ids", "loss_tokens"),
        expected,
    )


def test_packs_edge_case_rows_without_gaps(spark):
    limits = SequenceLimits(4096, 64, 4096)
    sequences_df = pack_sequences(
        documents(spark, EDGE_CASE_ROWS), tokenizer_path(WORD_BPE), 2, limits
    )
    packed_tokens = Counter()
    sequence_lengths = defaultdict(int)
    for piece in explode_segments(sequences_df).orderBy("offset").collect():
        assert (
            piece.offset == sequence_lengths[piece.sequence_id] <= 4096 - piece.length
        )
        sequence_lengths[piece.sequence_id] += piece.length
        indexed_ids = enumerate(
            np.frombuffer(piece.token_ids, "<u4").tolist(), piece.start
        )
        packed_tokens.update(
            (piece.doc_id, piece.doc_tokens, *token) for token in indexed_ids
        )
    encoded = [
        (doc_id, [*reference_token_ids(text), 2]) for doc_id, text in EDGE_CASE_ROWS
    ]
    expected = Counter(
        (n, len(ids), *token) for n, ids in encoded for token in enumerate(ids)
    )
    assert packed_tokens == expected
