"""Byte-level BPE tokenization with a cache, so each distinct word is encoded only once."""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from duebook.llm.batches import (
    sizes_to_offsets,
    to_binary_array,
    to_list_array,
    is_run_start,
    chunk_slices,
    flatten_text_bytes,
)

_ID_LISTS = pa.list_(pa.uint32())
_MEMORY_BYTES = 32 << 20
_BYTES_PER_CALL = 32 << 10


class BytePairEncoder:
    """Encodes texts exactly as the ``tokenizers`` definition does, without added special tokens.

    The byte-level pre-tokenizer always splits between a non-whitespace character and a following
    space, so the resulting segments can be encoded independently and cached. Other tokenizer
    types fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _is_plain_byte_level_bpe(self._tokenizer)
        self._sizes = _token_byte_lengths(self._tokenizer)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        data, offsets = flatten_text_bytes(texts)
        split_offsets = (
            np.sort(np.concatenate([offsets, _word_ends(data)]))
            if self._by_word
            else offsets
        )
        split_offsets = split_offsets[is_run_start(split_offsets)]
        words = to_binary_array(data, split_offsets).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return (
            ids.flatten().to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(split_offsets, offsets)],
        )

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > _MEMORY_BYTES:
            self._forget()
        cache_indices = np.array(pc.index_in(words, self._words).fill_null(-1))
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        chunks = chunk_slices(pc.binary_length(new_words).to_numpy(), _BYTES_PER_CALL)
        self._ids = pa.concat_arrays(
            [self._ids, *(self._ask(new_words[chunk]) for chunk in chunks)]
        )
        self._words = pa.concat_arrays([self._words, new_words])
        return self._ids.take(cache_indices)

    def _ask(self, words: pa.Array) -> pa.ListArray:
        """Encode words, joining them where boundaries are preserved to cut per-string overhead."""
        data, offsets = flatten_text_bytes(words)
        split_offsets = (
            np.setdiff1d(offsets, _word_ends(data), True) if self._by_word else offsets
        )
        strings = to_binary_array(data, split_offsets).cast(pa.string()).to_pylist()
        encodings = self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        ids_per_string = pa.array([encoding.ids for encoding in encodings], _ID_LISTS)
        if not self._by_word:
            return ids_per_string
        ids = ids_per_string.flatten()
        return to_list_array(
            ids, np.searchsorted(sizes_to_offsets(self._sizes[ids.to_numpy()]), offsets)
        )

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.binary()), pa.array([], _ID_LISTS)


def _word_ends(data: np.ndarray) -> np.ndarray:
    """Find spaces that follow U+0021 to U+007F or U+00C0 to U+07FF, both whitespace-free ranges."""
    space_offsets = np.flatnonzero(data[2:] == 0x20) + 2
    prev_byte = data[space_offsets - 1]
    lead_byte = data[space_offsets - 2]
    return space_offsets[
        (prev_byte > 0x20) & (prev_byte < 0x80)
        | (lead_byte >= 0xC3) & (lead_byte <= 0xDF)
    ]


def _token_byte_lengths(tokenizer: Tokenizer) -> np.ndarray:
    """Return each token's byte length, indexed by id. Byte-level tokens have one char per byte."""
    vocabulary = tokenizer.get_vocab()
    lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        lengths[token_id] = len(token.content.encode())
    return lengths


def _is_plain_byte_level_bpe(tokenizer: Tokenizer) -> bool:
    """Check for a plain byte-level BPE tokenizer, whose tokens reproduce the text byte for byte."""
    model = tokenizer.model
    if (
        tokenizer.normalizer
        or not tokenizer.pre_tokenizer
        or not isinstance(model, BPE)
    ):
        return False
    if model.continuing_subword_prefix or model.end_of_word_suffix:
        return False
    if any(tokenizer.token_to_id(byte) is None for byte in ByteLevel.alphabet()):
        return False
    pre_tokenizer_config = json.loads(tokenizer.pre_tokenizer.__getstate__())
    expected = {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return all(
        pre_tokenizer_config.get(key) == value for key, value in expected.items()
    ) and not any(
        token.lstrip or token.rstrip or " " in token.content for token in added_tokens
    )
