"""A minimal acyclic transducer from words to token ids (Mihov and Maurel, CIAA 2000).

Each arc consumes one byte or the end-of-word marker and emits ids. Ids are emitted as soon as they
are common to all words reachable through the arc, so words with the same suffix can share states.
"""

from collections.abc import Mapping, Sequence
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from eventlens.llm import storage
from eventlens.llm.arrays import get_bytes_and_offsets, concat_lists, lengths_to_offsets
from eventlens.llm.vocabulary import IDS_TYPE

# An arc label is either the end-of-word marker, which sorts first, or a byte value plus one.
_END = 0
_N_LABELS = 257
_ARC_SCHEMA = pa.schema(
    {"state_and_label": pa.int64(), "target": pa.int64(), "output": IDS_TYPE}
)

_Entry = tuple[bytes, tuple[int, ...]]


class Transducer:
    """A transition table of ``arcs`` sorted by state and label. The start state comes last."""

    def __init__(self, arcs: pa.RecordBatch):
        self.arcs = arcs

    @classmethod
    def compile(cls, lexicon: Mapping[bytes, Sequence[int]]) -> "Transducer":
        """Build the transducer bottom-up, deduplicating states with identical arcs."""
        states: dict[tuple, int] = {(): 0}

        def build_state(entries: list[_Entry], depth: int, n_emitted: int) -> int:
            arcs = []
            for byte, group in groupby(
                entries, lambda entry: entry[0][depth : depth + 1]
            ):
                branch = list(group)
                prefix = (
                    branch[0][1]
                    if len(branch) == 1
                    else commonprefix([ids for _, ids in branch])
                )
                target = build_state(branch, depth + 1, len(prefix)) if byte else 0
                arcs.append(
                    (ord(byte) + 1 if byte else _END, target, prefix[n_emitted:])
                )
            return states.setdefault(tuple(arcs), len(states))

        # Include the empty word so that the table always has at least one arc.
        build_state(
            sorted((word, tuple(ids)) for word, ids in {b"": (), **lexicon}.items()),
            0,
            0,
        )
        rows = [
            (state * _N_LABELS + label, target, output)
            for arcs, state in states.items()
            for label, target, output in arcs
        ]
        return cls(
            pa.record_batch([list(column) for column in zip(*rows)], schema=_ARC_SCHEMA)
        )

    @classmethod
    def open(cls, uri: str) -> "Transducer":
        """Memory-map a saved table so that all workers on a machine share its pages."""
        return cls(pa.ipc.open_file(storage.memory_map_file(uri)).get_batch(0))

    def save(self, uri: str) -> None:
        with storage.create(uri) as file, pa.ipc.new_file(file, _ARC_SCHEMA) as writer:
            writer.write_batch(self.arcs)

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return a mask of accepted ``words`` and their token ids, using a vectorized traversal."""
        keys = self.arcs["state_and_label"].to_numpy()
        targets = self.arcs["target"].to_numpy()
        data, offsets = get_bytes_and_offsets(words)
        labels = np.insert(data.astype(np.int16) + 1, offsets[1:], _END)
        offsets = offsets + np.arange(len(offsets))

        matched_arcs = np.full(len(labels), -1)
        positions = offsets[:-1]
        states = keys[-1] // _N_LABELS
        while len(positions):
            query_keys = states * _N_LABELS + labels[positions]
            arcs = np.searchsorted(keys[:-1], query_keys)
            has_arc = keys[arcs] == query_keys
            matched_arcs[positions[has_arc]] = arcs[has_arc]
            is_active = has_arc & (labels[positions] != _END)
            positions = positions[is_active] + 1
            states = targets[arcs[is_active]]

        is_accepted = matched_arcs[offsets[1:] - 1] >= 0
        lengths = np.diff(offsets)
        outputs = self.arcs["output"].take(
            matched_arcs[np.repeat(is_accepted, lengths)]
        )
        return is_accepted, concat_lists(
            outputs, lengths_to_offsets(lengths[is_accepted])
        )
