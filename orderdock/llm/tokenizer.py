"""Encode texts with a ``tokenizers`` file, sparing the library the words that it has seen."""

from __future__ import annotations

import json
import os
import string
from collections.abc import Callable
from functools import reduce
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from tokenizers import Tokenizer

from orderdock.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    mix64,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# The first bytes of every UTF-8 white-space character outside ASCII.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]

_IS_ASCII_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))

# A slot holds a word's bytes and length, and its ids and their count: 48 MB for 16-bit ids.
_CACHE_SLOTS = 2**20
_SLOT_BYTES = 23
_SLOT_IDS = 11

_WORDS_PER_CALL = 256


def read_tokenizer(path: str | None = None) -> str:
    """The content of a tokenizer file; by default the byte-level one in ``$TOKENIZER_DIR``.

    It is read where the job is submitted and travels with the tasks.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return Path(path).read_text(encoding="utf-8")


class Encoder:
    """Gives the ids of ``Tokenizer.encode(text, add_special_tokens=False)``, several times faster.

    A byte-level tokenizer always starts a new token at a space or line break before a visible
    character, and at a comma or full stop after a letter. Texts are cut there into words, whose ids
    are remembered. Any other kind of tokenizer is given the whole texts.
    """

    def __init__(self, definition: str, end_id: int):
        self._tokenizer, self._token_bytes, self._visible = _load_tokenizer(definition)
        self._end_id = end_id
        self._memory = (
            None if self._token_bytes is None else _WordCache(len(self._token_bytes))
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by the end id, and their bounds."""
        if self._token_bytes is None:
            ids, bounds = self._encode_each(texts.fill_null("").to_pylist())
        else:
            ids, bounds = self._encode_by_words(texts)
        return np.insert(ids, bounds[1:], self._end_id), bounds + np.arange(len(bounds))

    def _encode_by_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, bounds = flatten_bytes(texts)
        is_cut = self._word_starts(data, bounds)
        marks = np.flatnonzero((data[1:] == ord(",")) | (data[1:] == ord("."))) + 1
        is_cut[marks] = _IS_ASCII_LETTER[data[marks - 1]]
        is_cut[bounds] = True
        cuts = np.flatnonzero(is_cut)

        coded = to_binary_array(data, cuts).dictionary_encode()
        ids = self._memory.ids_of(coded.dictionary, self._encode_words).take(
            coded.indices
        )
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(cuts, bounds)],
        )

    def _word_starts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        starts = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero((data[:-1] == 0x20) | (data[:-1] == 0x0A))
        starts[spaces] = self._visible[data[spaces + 1]]
        starts[bounds - 1] = False
        return starts

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Each word's ids. Many go into one call, and token lengths part them again."""
        data, bounds = flatten_bytes(words)
        opens_call = ~self._word_starts(data, bounds)[bounds]
        opens_call[::_WORDS_PER_CALL] = True
        calls = to_binary_array(data, bounds[opens_call]).cast(pa.large_string())
        ids, _ = self._encode_each(calls.to_pylist())
        offsets = np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), bounds)
        return pa.LargeListArray.from_arrays(offsets, ids)

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        encoded = [encode([text], add_special_tokens=False)[0].ids for text in texts]
        bounds = lengths_to_offsets([len(ids) for ids in encoded])
        return np.fromiter(chain.from_iterable(encoded), np.int32, bounds[-1]), bounds


class _WordCache:
    """The ids of recent words in a table of fixed size. A word displaces the one in its slot."""

    def __init__(self, vocabulary_size: int):
        self._words = np.zeros((_CACHE_SLOTS, (_SLOT_BYTES + 1) // 8), np.uint64)
        self._ids = np.zeros(
            (_CACHE_SLOTS, _SLOT_IDS + 1), np.min_scalar_type(vocabulary_size)
        )

    def ids_of(
        self, words: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """A list of ids per word, from ``encode`` where the word isn't remembered."""
        keys, short = _pack_into_slots(*flatten_bytes(words), _SLOT_BYTES)
        keys = keys.view(np.uint64)
        slots = (
            reduce(lambda so_far, part: mix64(so_far + part), keys.T, 0) % _CACHE_SLOTS
        ).view(np.int64)
        known = (self._words.take(slots, axis=0) == keys).all(axis=1) & short
        rows = self._ids.take(slots[known], axis=0)
        values = rows[np.arange(_SLOT_IDS + 1) < rows[:, -1:]].astype(np.int32)
        remembered = pa.LargeListArray.from_arrays(
            lengths_to_offsets(rows[:, -1]), values
        )

        new = np.flatnonzero(~known)
        encoded = encode(words.take(new))
        rows, few = _pack_into_slots(
            encoded.values.to_numpy(), encoded.offsets.to_numpy(), _SLOT_IDS
        )
        fitting = np.flatnonzero(few & short[new])
        taken, firsts = np.unique(slots[new[fitting]], return_index=True)
        self._words[taken], self._ids[taken] = (
            keys[new[fitting[firsts]]],
            rows[fitting[firsts]],
        )

        places = (
            np.where(known, np.cumsum(known), len(remembered) + np.cumsum(~known)) - 1
        )
        return pa.concat_arrays([remembered, encoded]).take(places)


def _pack_into_slots(
    values: np.ndarray, bounds: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Each part as a row of ``width`` zero-padded values and its length, and whether it fits."""
    lengths = np.diff(bounds)
    rows = sliding_window_view(np.pad(values, (0, width + 1)), width + 1)[bounds[:-1]]
    rows *= np.tri(width + 1, k=-1, dtype=bool).take(lengths, axis=0, mode="clip")
    rows[:, -1] = lengths
    return rows, lengths <= width


def _load_tokenizer(
    definition: str,
) -> tuple[Tokenizer, np.ndarray | None, np.ndarray | None]:
    """The tokenizer and, if byte-level, each id's length and the bytes that surely begin a word."""
    # A task has one core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    settings = json.loads(definition)
    if not _is_plain_byte_level(settings):
        return tokenizer, None, None

    vocabulary = tokenizer.get_vocab()
    token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
    token_bytes[list(vocabulary.values())] = [len(token) for token in vocabulary]
    visible = np.arange(256) > 0x20
    visible[_UNICODE_SPACE_LEAD_BYTES] = False
    for added in settings["added_tokens"]:
        content = added["content"].encode()
        token_bytes[added["id"]], visible[content[0]] = len(content), False
    return tokenizer, token_bytes, visible


def _is_plain_byte_level(settings: dict) -> bool:
    splitter = settings["pre_tokenizer"] or {}
    model = settings["model"]
    return (
        settings["normalizer"] is None
        and splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            added["lstrip"]
            or added["rstrip"]
            or added["single_word"]
            or any(c.isspace() or c in ",." for c in added["content"])
            for added in settings["added_tokens"]
        )
    )
