"""Load a byte-level BPE vocabulary from a ``tokenizers`` file and apply its merges exactly."""

import heapq
import json
import os
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from eventlens.llm.arrays import (
    get_bytes_and_offsets,
    build_binary_array,
    build_list_array,
    lengths_to_offsets,
)

IDS_TYPE = pa.list_(pa.int32())

# In bytes. Longer words are too rare to cache and would slow down the vectorized merge.
MAX_COMMON_WORD_LENGTH = 48

_ID_BITS = 24


def tokenizer_path(name: str) -> str:
    """Return the path of a file in the ``TOKENIZER_DIR`` directory."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_ids(ids: pa.ListArray) -> pa.Array:
    """Serialize each list of token ids as little-endian unsigned 32-bit integers."""
    offsets = ids.offsets.to_numpy().astype(np.int64)
    return build_binary_array(
        ids.values.to_numpy().astype("<u4").view(np.uint8), 4 * offsets
    )


def unpack_ids(packed: pa.Array) -> pa.ListArray:
    data, offsets = get_bytes_and_offsets(packed)
    return build_list_array(data.view("<i4"), offsets // 4)


class Vocabulary:
    """A BPE vocabulary: ``tokens`` (bytes by id), ``special`` token ids and ranked merges."""

    def __init__(self, path: str):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(config):
            raise ValueError(f"{path} isn't a byte-level BPE that leaves text as it is")
        vocab = config["model"]["vocab"]
        alphabet = byte_alphabet()
        added_tokens = config["added_tokens"]
        self.special = {
            token["content"].encode(): token["id"] for token in added_tokens
        }

        to_latin_1 = {ord(character): byte for byte, character in enumerate(alphabet)}
        tokens = {
            idx: token.translate(to_latin_1).encode("latin-1")
            for token, idx in vocab.items()
        }
        tokens |= {idx: token for token, idx in self.special.items()}
        self.tokens = pa.array(
            [tokens.get(idx, b"") for idx in range(max(tokens) + 1)], pa.binary()
        )

        merges = config["model"]["merges"]
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        ]
        self._byte_ids = np.array(
            [vocab[character] for character in alphabet], np.int64
        )
        self._pairs = pd.Index(
            [vocab[left] << _ID_BITS | vocab[right] for left, right in pairs]
        )
        self._merged_ids = np.array(
            [vocab[left + right] for left, right in pairs], np.int64
        )
        self._ranks = {pair: rank for rank, pair in enumerate(self._pairs.tolist())}

    def spell(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes, skipping null and unknown ids."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        valid_ids = pa.array(
            flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self.tokens))
        )
        data, offsets = get_bytes_and_offsets(self.tokens.take(valid_ids))
        return build_binary_array(
            data,
            offsets[lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())],
        )

    def merge(self, words: pa.Array) -> pa.ListArray:
        """Encode each word as ids by repeatedly merging its lowest-rank pair, leftmost first."""
        is_long = pc.binary_length(words).to_numpy() > MAX_COMMON_WORD_LENGTH
        merged = [
            pa.array(
                map(self._merge_with_heap, words.filter(is_long).to_pylist()), IDS_TYPE
            )
        ]
        word_indices = [np.flatnonzero(is_long)]

        active_indices = np.flatnonzero(~is_long)
        data, offsets = get_bytes_and_offsets(words.take(active_indices))
        symbols = self._byte_ids[data]
        no_merge_rank = len(self._pairs)
        ranks = self._ranks_of(symbols, np.roll(symbols, -1))
        while len(active_indices):
            ranks[offsets[1:] - 1] = no_merge_rank
            best_pairs = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), offsets[:-1]
            )
            can_merge = best_pairs >> 32 < no_merge_rank
            lengths = np.diff(offsets)
            keep_mask = np.repeat(can_merge, lengths)
            merged.append(
                build_list_array(
                    symbols[~keep_mask].astype(np.int32),
                    lengths_to_offsets(lengths[~can_merge]),
                )
            )
            word_indices.append(active_indices[~can_merge])

            left = best_pairs[can_merge] & 0xFFFFFFFF
            symbols[left] = self._merged_ids[ranks[left]]
            ranks[left - 1] = self._ranks_of(symbols[left - 1], symbols[left])
            ranks[left] = self._ranks_of(
                symbols[left], symbols.take(left + 2, mode="clip")
            )
            keep_mask[left + 1] = False
            keep_indices = np.flatnonzero(keep_mask)
            symbols = symbols[keep_indices]
            ranks = ranks[keep_indices]
            active_indices = active_indices[can_merge]
            offsets = lengths_to_offsets(lengths[can_merge] - 1)
        return pa.concat_arrays(merged).take(np.argsort(np.concatenate(word_indices)))

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank, or the total number of merges if it can't be merged."""
        ranks = self._pairs.get_indexer(left << _ID_BITS | right)
        return np.where(ranks < 0, len(self._pairs), ranks)

    def _merge_with_heap(self, word: bytes) -> list[int]:
        # The sentinel -1 marks a removed symbol or the end of the word. It never matches a merge.
        symbols = [*self._byte_ids[np.frombuffer(word, np.uint8)].tolist(), -1]
        prev_pos = list(range(-1, len(word)))
        next_pos = list(range(1, len(word) + 1))
        heap: list[tuple[int, int]] = []

        def rank_at(left: int) -> int | None:
            return self._ranks.get(symbols[left] << _ID_BITS | symbols[next_pos[left]])

        def push_candidate(left: int) -> None:
            if left >= 0 and (rank := rank_at(left)) is not None:
                heapq.heappush(heap, (rank, left))

        for left in range(len(word)):
            push_candidate(left)
        while heap:
            rank, left = heapq.heappop(heap)
            if rank_at(left) == rank:
                right = next_pos[left]
                symbols[left], symbols[right] = int(self._merged_ids[rank]), -1
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                push_candidate(prev_pos[left])
                push_candidate(left)
        return [symbol for symbol in symbols if symbol >= 0]


def byte_alphabet() -> str:
    """Map each byte to a character: itself if visible, else the next code point from U+0100."""
    substitutes = map(chr, range(0x100, 0x200))
    latin_1 = map(chr, range(0x100))
    return "".join(
        ch if ch.isprintable() and ch != " " else next(substitutes) for ch in latin_1
    )


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        (model.get("type", "BPE"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config["normalizer"]
        and not any(map(model.get, model_options))
        and not any(
            token[name] for token in config["added_tokens"] for name in token_options
        )
    )
