"""Encode words with two tokenizers and align their tokens by byte span.

Neither tokenizer produces a token that spans a non-whitespace character and the following space.
A text split at those boundaries can therefore be aligned word by word, and each worker can cache
the alignments of repeated words.
"""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from eventlens.llm.arrays import (
    get_bytes_and_offsets,
    build_binary_array,
    build_list_array,
    concat_lists,
    lengths_to_offsets,
)
from eventlens.llm.spill_runs import ID_BITS
from eventlens.llm.vocabulary import IDS_TYPE, Vocabulary
from eventlens.llm.words import pretokenize_bpe

_SPACE_MARK = "▁"

# Prefixes for serialized ids: "," continues a side, ";" starts a group, "|" starts its B side.
_SEPARATORS = ",;|"

_CACHE_BYTES = 32 << 20


class WordAligner:
    """Aligns a ``tokenizers`` byte-level BPE (side A) with a SentencePiece model (side B)."""

    def __init__(self, bpe_path: str, sentencepiece_path: str):
        self._bpe = Vocabulary(bpe_path)
        self._model = SentencePieceProcessor(model_file=sentencepiece_path)
        pieces = [
            self._bytes_of_piece(piece_id) for piece_id in range(len(self._model))
        ]
        if any(re.search(rb"[^ ] ", piece) for piece in pieces):
            raise ValueError(f"{sentencepiece_path} has pieces that span words")
        self._tokens = (self._bpe.tokens, pa.array(pieces, pa.binary()))
        n_ids = max(map(len, self._tokens))
        if n_ids > 1 << ID_BITS:
            raise ValueError(f"a vocabulary may have at most {1 << ID_BITS} ids")
        labels = [
            f"{separator}{idx}" for idx in range(n_ids) for separator in _SEPARATORS
        ]
        self._labels = pa.array(labels, pa.binary())
        self._known = self._align(pa.array([], pa.binary()))

    def aligned(self, words: pa.Array) -> pa.RecordBatch:
        """Return one alignment row per word. ``words`` must be distinct and start with a space.

        Each row has ``n_a``, ``n_b``, ``n_groups``, the ``links`` as pairs of ids, and the
        serialized ``groups``, each prefixed with a semicolon. A word that doesn't round-trip byte
        for byte through both tokenizers is flagged ``is_lossy`` and has no tokens.
        """
        # Arrow rehashes the second argument on every call, so pass the smaller array there.
        positions = pc.index_in(self._known["word"], words)
        is_hit = positions.is_valid()
        hit_indices = positions.filter(is_hit).to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_alignments = self._align(words.take(miss_indices))
        alignments = pa.concat_batches([self._known.filter(is_hit), new_alignments])
        if self._known.nbytes + new_alignments.nbytes <= _CACHE_BYTES:
            self._known = pa.concat_batches([self._known, new_alignments])
        return alignments.take(np.argsort(np.append(hit_indices, miss_indices)))

    def _bytes_of_piece(self, piece_id: int) -> bytes:
        piece = self._model.id_to_piece(piece_id)
        if self._model.is_byte(piece_id):
            return bytes([int(piece[1:-1], 16)])
        return piece.replace(_SPACE_MARK, " ").encode()

    def _encode(self, words: pa.Array) -> tuple[pa.ListArray, pa.ListArray]:
        pretokens = pretokenize_bpe(words, special_tokens=[])
        encoded = pretokens.values.dictionary_encode()
        a_ids = concat_lists(
            self._bpe.merge(encoded.dictionary).take(encoded.indices),
            pretokens.offsets.to_numpy(),
        )
        # SentencePiece adds the leading space back, except when the input is empty.
        stripped = pc.binary_replace_slice(words, 0, 1, b"").to_numpy(
            zero_copy_only=False
        )
        space_ids = [self._model.piece_to_id(_SPACE_MARK)]
        b_ids = [
            ids or space_ids
            for ids in self._model.encode(stripped.tolist(), num_threads=1)
        ]
        return a_ids, pa.array(b_ids, IDS_TYPE)

    def _align(self, words: pa.Array) -> pa.RecordBatch:
        encodings = self._encode(words)
        decoded = [
            _concat_by_indices(tokens, ids)
            for tokens, ids in zip(self._tokens, encodings)
        ]
        is_lossy = pc.or_(
            *(pc.not_equal(decoded_words, words) for decoded_words in decoded)
        )
        encodings = [
            pc.if_else(is_lossy, pa.scalar([], IDS_TYPE), ids) for ids in encodings
        ]
        a_ids, b_ids = (ids.flatten().to_numpy().astype(np.int64) for ids in encodings)
        n_a, n_b = (ids.value_lengths().to_numpy() for ids in encodings)
        a_starts, b_starts = (
            lengths_to_offsets(pc.binary_length(tokens).to_numpy()[ids])
            for tokens, ids in zip(self._tokens, (a_ids, b_ids))
        )

        # Links start at token boundaries on either side; groups start at boundaries shared by both.
        is_a_start, is_b_start = np.zeros((2, a_starts[-1] + 1), bool)
        is_a_start[a_starts] = is_b_start[b_starts] = True
        word_starts = a_starts[lengths_to_offsets(n_a)]
        link_starts = np.flatnonzero(is_a_start | is_b_start)
        a_indices, b_indices = (
            np.cumsum(mask[link_starts[:-1]]) - 1 for mask in (is_a_start, is_b_start)
        )
        links = a_ids[a_indices] << ID_BITS | b_ids[b_indices]
        group_offsets = np.searchsorted(
            np.flatnonzero(is_a_start & is_b_start), word_starts
        )

        a_starts_group = is_b_start[a_starts[:-1]]
        b_starts_group = is_a_start[b_starts[:-1]]
        labels = np.append(a_ids, b_ids) * len(_SEPARATORS) + np.append(
            a_starts_group, 2 * b_starts_group
        )
        group_order = np.argsort(
            np.append(np.cumsum(a_starts_group), np.cumsum(b_starts_group)),
            kind="stable",
        )
        sorted_labels = build_list_array(
            labels[group_order], lengths_to_offsets(n_a + n_b)
        )
        return pa.record_batch(
            {
                "word": words,
                "is_lossy": is_lossy,
                "n_a": n_a,
                "n_b": n_b,
                "n_groups": np.diff(group_offsets).astype(np.int32),
                "links": build_list_array(
                    links, np.searchsorted(link_starts, word_starts)
                ),
                "groups": _concat_by_indices(self._labels, sorted_labels),
            }
        )


def _concat_by_indices(values: pa.Array, indices: pa.ListArray) -> pa.Array:
    """Concatenate the ``values`` selected by each list of ``indices``."""
    data, offsets = get_bytes_and_offsets(values.take(indices.flatten()))
    return build_binary_array(
        data, offsets[lengths_to_offsets(indices.value_lengths().to_numpy())]
    )
