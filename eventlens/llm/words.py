"""Vectorized, byte-level word splitting for batches of texts."""

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from eventlens.llm.arrays import (
    get_bytes_and_offsets,
    build_binary_array,
    build_list_array,
)

_OTHER, _SPACE, _LETTER, _NUMBER = range(4)

# The characters with Unicode's White_Space property.
_WHITE_SPACE = [
    *"\t\n\v\f\r \x85\xa0\u1680",
    *map(chr, range(0x2000, 0x200B)),
    *"\u2028\u2029\u202f\u205f\u3000",
]

# Contraction suffixes that byte-level BPE keeps attached to the preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

_CHUNK_BYTES = 1 << 20
_WORD_THEN_SPACE = re.compile(rb"[!-~] ")


def pieces(
    texts: pa.Array, n_bytes: int = _CHUNK_BYTES
) -> Iterator[tuple[int, pa.Array]]:
    """Yield ``(first row index, chunk)`` for consecutive chunks of about ``n_bytes`` of ``texts``.

    Long texts continue in the next chunk, so they need no more memory to process than short ones.
    They are split between a word and a space, which doesn't affect this module's word splitters.
    """
    data, offsets = get_bytes_and_offsets(texts)
    start = 0
    while start < len(data):
        min_end = min(start + n_bytes, len(data))
        first = np.searchsorted(offsets, start, "right") - 1
        last = np.searchsorted(offsets, min_end)
        boundary = _WORD_THEN_SPACE.search(data, min_end, offsets[last])
        end = boundary.end() - 1 if boundary else int(offsets[last])
        chunk_offsets = np.clip(offsets[first : last + 1], start, end) - start
        yield int(first), build_binary_array(data[start:end], chunk_offsets).view(
            pa.string()
        )
        start = end


def count_words(texts: pa.Array) -> np.ndarray:
    """Count the words in each text, using ASCII whitespace as the delimiter."""
    data, offsets = get_bytes_and_offsets(texts)
    is_word = ~_is_ascii_space(data)
    starts = np.flatnonzero(is_word & ~_lag_byte_flags(is_word, offsets))
    return np.diff(np.searchsorted(starts, offsets))


def collapse_whitespace(texts: pa.Array) -> pa.Array:
    """Return each text as bytes, replacing every run of ASCII whitespace with a single space."""
    data, offsets = get_bytes_and_offsets(texts)
    is_space = _is_ascii_space(data)
    is_extra = is_space & _lag_byte_flags(is_space, offsets)
    collapsed = np.where(is_space, np.uint8(ord(" ")), data)[~is_extra]
    return build_binary_array(
        collapsed, offsets - np.searchsorted(np.flatnonzero(is_extra), offsets)
    )


def split_lowercase_words(texts: pa.Array) -> pa.ListArray:
    """Split each text into lowercase alphanumeric words."""
    data, offsets = get_bytes_and_offsets(pc.utf8_lower(texts))
    is_word = _classify_bytes(data) >= _LETTER
    is_start = is_word & ~_lag_byte_flags(is_word, offsets)
    word_bytes = data[is_word]
    words = build_binary_array(
        word_bytes, np.append(np.flatnonzero(is_start[is_word]), len(word_bytes))
    )
    return build_list_array(
        words.view(pa.string()), np.searchsorted(np.flatnonzero(is_start), offsets)
    )


def split_words_and_symbols(texts: pa.Array) -> pa.ListArray:
    """Split each text into runs of letters, of numbers and of other non-whitespace characters."""
    data, offsets = get_bytes_and_offsets(texts)
    char_classes = _classify_bytes(data)
    is_start = np.ones(len(data) + 1, bool)
    is_start[1:-1] = char_classes[1:] != char_classes[:-1]
    is_start[offsets] = True
    is_token = char_classes != _SPACE
    is_start = is_start[:-1] & is_token
    token_bytes = data[is_token]
    tokens = build_binary_array(
        token_bytes, np.append(np.flatnonzero(is_start[is_token]), len(token_bytes))
    )
    return build_list_array(
        tokens.view(pa.string()), np.searchsorted(np.flatnonzero(is_start), offsets)
    )


def split_before_spaces(texts: pa.Array) -> pa.ListArray:
    """Split texts before each space (U+0020) that follows non-whitespace, keeping all bytes."""
    data, offsets = get_bytes_and_offsets(texts)
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = (data[1:] == ord(" ")) & (_classify_bytes(data)[:-1] != _SPACE)
    is_start[offsets] = True
    starts = np.flatnonzero(is_start)
    return build_list_array(
        build_binary_array(data, starts), np.searchsorted(starts, offsets)
    )


def pretokenize_bpe(texts: pa.Array, special_tokens: Sequence[bytes]) -> pa.ListArray:
    r"""Split each text into pre-tokens, the units within which byte-level BPE applies merges.

    Each special token is one pre-token. The text between special tokens is split into matches of
    ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``.
    """
    data, offsets = get_bytes_and_offsets(texts)
    special_spans = np.array(
        [*_find_token_spans(special_tokens, data, offsets)], np.int64
    ).reshape(-1, 2)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[special_spans] = True

    char_classes = _classify_bytes(data)
    is_start = is_boundary.copy()
    is_start[1:-1] |= char_classes[1:] != char_classes[:-1]

    # Split off the last whitespace character before a word. If it is U+0020, attach it to the word.
    is_space = char_classes == _SPACE
    last_spaces = np.flatnonzero(is_space[:-1] & ~is_space[1:] & ~is_boundary[1:-1])
    is_start[last_spaces + 1] = data[last_spaces] != ord(" ")
    while (is_continuation_byte := data[last_spaces] >> 6 == 0b10).any():
        last_spaces -= is_continuation_byte
    is_start[last_spaces] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
    for suffix in _CONTRACTIONS:
        ends = apostrophes + 1
        for letter in suffix:
            ends = ends[~is_boundary[ends]]
            ends = ends[data[ends] == letter] + 1
        is_start[ends - len(suffix)] = False
        is_start[ends] = True

    for start, end in special_spans:
        is_start[start + 1 : end] = False
    starts = np.flatnonzero(is_start)
    return build_list_array(
        build_binary_array(data, starts), np.searchsorted(starts, offsets)
    )


def _find_token_spans(
    tokens: Sequence[bytes], data: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple]:
    pattern = re.compile(
        b"|".join(map(re.escape, sorted(tokens, key=len, reverse=True)))
    )
    if tokens and pattern.search(data):
        for start, end in zip(offsets, offsets[1:]):
            yield from (match.span() for match in pattern.finditer(data, start, end))


def _is_ascii_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def _lag_byte_flags(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the previous byte's flag for each byte, or False at the start of a text."""
    shifted = np.concatenate(([False], flags))
    shifted[offsets] = False
    return shifted[:-1]


def _classify_characters(characters: pa.Array) -> np.ndarray:
    masks = {
        _LETTER: pc.utf8_is_alpha(characters),
        _NUMBER: pc.utf8_is_numeric(characters),
        _SPACE: pc.is_in(characters, pa.array(_WHITE_SPACE)),
    }
    conditions = [mask.to_numpy(zero_copy_only=False) for mask in masks.values()]
    return np.select(conditions, list(masks), _OTHER).astype(np.uint8)


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Label each UTF-8 byte with the class of the character it belongs to."""
    ascii_classes = _classify_characters(pa.array([chr(code) for code in range(128)]))
    char_classes = np.frombuffer(
        bytearray(data).translate(2 * ascii_classes.tobytes()), np.uint8
    )
    non_ascii = np.flatnonzero(data >= 0x80)
    offsets = np.append(np.flatnonzero(data[non_ascii] >= 0xC0), len(non_ascii))
    characters = build_binary_array(data[non_ascii], offsets).view(pa.string())
    char_classes[non_ascii] = np.repeat(
        _classify_characters(characters), np.diff(offsets)
    )
    return char_classes
