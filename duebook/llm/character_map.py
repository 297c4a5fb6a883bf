"""SentencePiece normalisation that tracks the source offset of each output byte."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from duebook.llm.batches import expand_ranges, is_run_start

_SPACE = 0x20
_SPACE_MARK = "▁".encode()

# Maps a source offset to (match length in bytes, replacement bytes).
Replacements = dict[int, tuple[int, bytes]]


class Normaliser(NamedTuple):
    """A model's precompiled character map and whitespace rules."""

    character_map: bytes
    verbatim: tuple[bytes, ...]  # user-defined symbols, exempt from the character map
    add_space: bool
    space_goes_last: bool
    squeeze_spaces: bool
    mark_spaces: bool


def normalise(rules: Normaliser, text: bytes) -> tuple[bytes, np.ndarray]:
    """Return normalised UTF-8 ``text`` and the source offset of each byte, plus the end offset.

    All bytes produced by the same character or character map match share its start offset.
    """
    replacements = _find_replacements(rules, text)
    data, source_offsets = _apply_replacements(text, replacements)
    start, end = 0, len(text)
    if rules.squeeze_spaces:
        data, source_offsets = _collapse_spaces(data, source_offsets)
        start = _skip_leading_spaces(text, replacements)
    if start == end:
        return b"", np.array([end], np.int32)

    space = _SPACE_MARK if rules.mark_spaces else b" "
    normalised = data.tobytes().replace(b" ", space)
    source_offsets = source_offsets.repeat(1 + (len(space) - 1) * (data == _SPACE))
    if rules.add_space and not rules.space_goes_last:
        normalised = space + normalised
        source_offsets = np.concatenate([[start] * len(space), source_offsets])
    size = len(normalised)
    while rules.squeeze_spaces and normalised.endswith(space, 0, size):
        size -= len(space)
        end = source_offsets[size]
    suffix = space if rules.add_space and rules.space_goes_last else b""
    end_offsets = [end] * (len(suffix) + 1)
    return normalised[:size] + suffix, np.concatenate(
        [source_offsets[:size], end_offsets], dtype=np.int32
    )


def _apply_replacements(
    text: bytes, replacements: Replacements
) -> tuple[np.ndarray, np.ndarray]:
    """Apply all replacements and return the resulting bytes with their source offsets."""
    data = np.frombuffer(text, np.uint8)
    source_offsets = np.maximum.accumulate(
        np.arange(len(data), dtype=np.int32) * (data & 0xC0 != 0x80)
    )
    if not replacements:
        return data, source_offsets
    match_lengths, strings = zip(*replacements.values())
    starts = np.array(list(replacements))
    replacement_lengths = np.array([len(string) for string in strings])
    repeat_counts = np.ones(len(data), np.int64)
    repeat_counts[expand_ranges(starts, np.array(match_lengths))] = 0
    repeat_counts[starts] = replacement_lengths
    output = data.repeat(repeat_counts)
    positions = expand_ranges(
        repeat_counts.cumsum()[starts] - replacement_lengths, replacement_lengths
    )
    output[positions] = np.frombuffer(b"".join(strings), np.uint8)
    return output, source_offsets.repeat(repeat_counts)


def _find_replacements(rules: Normaliser, text: bytes) -> Replacements:
    """Find non-overlapping replacements using leftmost-longest matching."""
    longest_matches = {}
    for start, length, replacement in _iter_trie_matches(rules.character_map, text):
        longest_matches[start] = length, replacement
    for symbol in sorted(rules.verbatim, key=len):
        start = text.find(symbol)
        while start >= 0:
            longest_matches[start] = len(symbol), symbol
            start = text.find(symbol, start + 1)
    replacements, prev_end = {}, 0
    for start, (length, replacement) in sorted(longest_matches.items()):
        if start >= prev_end:
            replacements[start], prev_end = (length, replacement), start + length
    return replacements


def _iter_trie_matches(
    character_map: bytes, text: bytes
) -> Iterator[tuple[int, int, bytes]]:
    """Yield all character map matches, shortest first, walking the trie from all offsets at once.

    A precompiled map contains the size of a double-array trie, the trie, and the null-terminated
    replacements. Each trie unit stores its label in the low byte, a has-value flag in bit 8, and
    its child offset in bits 10 and up, scaled by 256 if bit 9 is set. Bit 31 marks a value.
    """
    if not character_map:
        return
    trie_size = int.from_bytes(character_map[:4], "little")
    trie = np.frombuffer(character_map, "<u4", trie_size // 4, 4)
    data = np.frombuffer(text, np.uint8)

    def get_child_offsets(units: np.ndarray) -> np.ndarray:
        return units >> 10 << ((units & 0x200) >> 6)

    starts = np.flatnonzero(data & 0xC0 != 0x80)
    nodes = get_child_offsets(trie[:1]).repeat(len(starts))
    length = 0
    while len(starts):
        labels = data.take(starts + length, mode="clip")
        length += 1
        units = trie.take(nodes ^ labels, mode="clip")
        is_match = (units & 0x800000FF == labels) & (starts + length <= len(data))
        starts, units, nodes = (
            starts[is_match],
            units[is_match],
            (nodes ^ labels)[is_match],
        )
        nodes ^= get_child_offsets(units)
        has_value = units & 0x100 > 0
        value_offsets = 4 + trie_size + (trie[nodes[has_value]] & 0x7FFFFFFF)
        for start, offset in zip(starts[has_value].tolist(), value_offsets.tolist()):
            yield start, length, character_map[offset : character_map.index(0, offset)]


def _collapse_spaces(
    data: np.ndarray, source_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop leading spaces and spaces that extend a run started by an earlier source character."""
    is_space = data == _SPACE
    run_starts = np.maximum.accumulate(np.arange(len(data)) * is_run_start(is_space))
    keep_mask = ~is_space | (run_starts > 0) & (
        source_offsets == source_offsets[run_starts]
    )
    return data[keep_mask], source_offsets[keep_mask]


def _skip_leading_spaces(text: bytes, replacements: Replacements) -> int:
    offset = 0
    while True:
        length, replacement = replacements.get(offset, (1, text[offset : offset + 1]))
        if replacement != b" ":
            return offset
        offset += length
