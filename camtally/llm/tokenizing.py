"""Fast, exact batch tokenization using a ``tokenizers`` vocabulary file."""

import json
import os
import re
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from camtally.llm.hashing import lengths_to_offsets
from camtally.llm.texts import to_list_array

# Bytes of text per batch: large enough for most words to repeat, small enough for any worker.
ENCODE_BYTES = 4 << 20

_REMEMBERED_WORDS = 1 << 21
_WORDS_PER_CALL = 512

# Letters that remain single letters under every normalizer below.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)

# Tokenizer pipeline steps that process whitespace-separated words independently.
_SPACE_DROPPING_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_WORD_SPLITTERS = [
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    _SPACE_DROPPING_SPLIT,
]
_WORD_NORMALIZERS = [
    *({"type": kind} for kind in ("NFC", "NFD", "NFKC", "NFKD", "Lowercase")),
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder of {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


class Encoder:
    """Produces the same ids as ``tokenizers``, without special tokens, truncation or padding.

    If the tokenizer treats whitespace-separated words independently, each distinct word is
    encoded once and cached, which is several times faster. Otherwise, texts are encoded whole.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        config = json.loads(definition)
        self.encodes_by_word = _encodes_by_word(config)
        self._shares_stems = _shares_stems(config)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        if not self.encodes_by_word:
            ids = pa.array(
                map(self._ids_of_text, texts.to_pylist()), pa.list_(pa.uint32())
            )
            return ids.flatten().to_numpy(), lengths_to_offsets(
                ids.value_lengths().to_numpy()
            )
        words = pc.ascii_split_whitespace(texts.cast(pa.large_string()))
        dict_encoded = words.flatten().dictionary_encode()
        lookup_ids = self._ids_by_stem if self._shares_stems else self._remembered_ids
        ids = lookup_ids(dict_encoded.dictionary).take(dict_encoded.indices)
        word_offsets = lengths_to_offsets(words.value_lengths().to_numpy())
        return (
            ids.flatten().to_numpy(),
            lengths_to_offsets(ids.value_lengths().to_numpy())[word_offsets],
        )

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def _ids_of_text(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _ids_by_stem(self, words: pa.Array) -> pa.ListArray:
        """Look up "Word," as "word" and ",", so that variants of a word share a cache entry."""
        stems = pc.ascii_rtrim(words, string.punctuation)
        suffixes = pc.utf8_ltrim(words, _LETTERS)
        combined_length = pc.add(pc.binary_length(stems), pc.binary_length(suffixes))
        can_split = pc.equal(combined_length, pc.binary_length(words))
        parts = [
            pc.if_else(can_split, pc.ascii_lower(stems), words),
            pc.if_else(can_split, suffixes, ""),
        ]
        dict_encoded = pa.concat_arrays(parts).dictionary_encode()
        interleaved_indices = dict_encoded.indices.to_numpy().reshape(2, -1).T.ravel()
        ids = self._remembered_ids(dict_encoded.dictionary).take(interleaved_indices)
        return pa.ListArray.from_arrays(ids.offsets.to_numpy()[::2], ids.values)

    def _remembered_ids(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct words, encoding only the cache misses."""
        if max(len(self._words), self._words.nbytes // 32) > _REMEMBERED_WORDS:
            self._forget()
        matches = pc.index_in(self._words, value_set=words)
        cache_indices = np.full(len(words), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        batches = (
            misses.slice(start, _WORDS_PER_CALL)
            for start in range(0, len(misses), _WORDS_PER_CALL)
        )
        ids = pa.concat_arrays([self._ids, *map(self._ids_of_words, batches)])
        self._words, self._ids = pa.concat_arrays([self._words, misses]), ids
        return ids.take(cache_indices)

    def _ids_of_words(self, words: pa.Array) -> pa.ListArray:
        encoding = self.tokenizer.encode(
            words.to_pylist(), is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return to_list_array(np.array(encoding.ids, np.uint32), offsets)


class SharedEncoder:
    """Broadcasts a vocabulary file so that executors do not need a local copy."""

    def __init__(self, spark: SparkSession, path: str):
        definition = Path(path).read_text(encoding="utf-8")
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def in_task(self) -> Encoder:
        """Return the worker's encoder, cached in the broadcast value for reuse across tasks."""
        state = self._shared.value
        if "encoder" not in state:
            state["encoder"] = Encoder(state["definition"])
        return state["encoder"]


def _steps(config: dict) -> tuple[list[dict], list[dict]]:
    """Return the normalizers and pre-tokenizers of a tokenizer config."""
    stages = (config.get("normalizer"), config.get("pre_tokenizer"))
    return tuple(
        stage.get(steps_key, [stage]) if stage else []
        for stage, steps_key in zip(stages, ("normalizers", "pretokenizers"))
    )


def _encodes_by_word(config: dict) -> bool:
    normalizers, pre_tokenizers = _steps(config)
    return (
        any(pre_tokenizers[:1] == [splitter] for splitter in _WORD_SPLITTERS)
        and all(step["type"] == "ByteLevel" for step in pre_tokenizers[1:])
        and all(step in _WORD_NORMALIZERS for step in normalizers)
        and not any(
            re.search(r"\s", token["content"]) for token in config["added_tokens"]
        )
        and not config["model"].get("dropout")
    )


def _shares_stems(config: dict) -> bool:
    """Check that letters are lowercased, split from punctuation and cannot form an added token."""
    normalizers, pre_tokenizers = _steps(config)
    return (
        pre_tokenizers[:1] == [_SPACE_DROPPING_SPLIT]
        and {"type": "Lowercase"} in normalizers
        and all(
            re.search(r"\W[a-z]", token["content"]) for token in config["added_tokens"]
        )
    )
