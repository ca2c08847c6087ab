"""Read, write and k-way merge sorted runs of id pairs, stored as compressed frames in shared files.

A pair is packed into one integer with its first id in the high bits, so sorting groups pairs by
first id. A run is a list of frames, and a group never spans frames. A task keeps one frame per run
in memory.
"""

import heapq
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import zstandard

from eventlens.llm.arrays import merge_counts, run_offsets, spans
from eventlens.llm.storage import RecordAppender, RangeReader

ID_BITS = 21

# A column of sorted pairs, followed by parallel columns of integer values.
Block = Sequence[np.ndarray]

_MERGED_FRAMES = 16


def write_frame(writer: RecordAppender, columns: Sequence[np.ndarray]) -> dict:
    """Write equal-length unsigned integer columns as zstd-compressed byte planes."""
    width = np.min_scalar_type(max(int(column.max()) for column in columns)).itemsize
    values = np.stack([column.astype(f"<u{width}") for column in columns])
    planes = values.view(np.uint8).reshape(len(columns), -1, width).transpose(0, 2, 1)
    compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
    return writer.append(
        compressor.compress(bytes([len(columns), width]) + planes.tobytes())
    )


def read_frame(source: RangeReader, address: dict) -> np.ndarray:
    """Read a frame's columns. Raises ``zstandard.ZstdError`` if the frame is corrupt."""
    data = zstandard.decompress(source.read(**address))
    n_columns, width = data[:2]
    planes = np.frombuffer(data, np.uint8, offset=2).reshape(n_columns, width, -1)
    columns = planes[:, 0].astype(np.int64)
    for plane in range(1, width):
        columns |= planes[:, plane].astype(np.int64) << 8 * plane
    return columns


def write_run(
    writer: RecordAppender, blocks: Iterable[Block], frame_pairs: int
) -> list[dict]:
    """Write ``blocks`` in frames of about ``frame_pairs`` pairs and return the frame addresses."""
    frames = []
    for pairs, *values in blocks:
        group_offsets = run_offsets(pairs >> ID_BITS)
        for span in spans(group_offsets, frame_pairs):
            frame_rows = slice(group_offsets[span.start], group_offsets[span.stop])
            deltas = np.diff(pairs[frame_rows], prepend=0)
            frames.append(
                write_frame(
                    writer, [deltas, *(column[frame_rows] for column in values)]
                )
            )
    return frames


def read_run(source: RangeReader, frames: Iterable[dict]) -> Iterator[Block]:
    for address in frames:
        deltas, *values = read_frame(source, address)
        yield np.cumsum(deltas), *values


def merge_runs(runs: Sequence[Iterator[Block]]) -> Iterator[Block]:
    """Merge ``runs`` into sorted blocks, summing counts per pair. A first id never spans blocks.

    A min-heap orders the runs by the smallest first id in their next frame. Buffered counts are
    final for every first id below the top of the heap.
    """
    heap: list[tuple[int, int, Block]] = []

    def push_next_frame(run_idx: int) -> None:
        if (frame := next(runs[run_idx], None)) is not None:
            heapq.heappush(heap, (int(frame[0][0]) >> ID_BITS, run_idx, frame))

    for run_idx in range(len(runs)):
        push_next_frame(run_idx)
    buffer: list[Block] = []
    while heap:
        _, run_idx, frame = heapq.heappop(heap)
        buffer.append(frame)
        push_next_frame(run_idx)
        if len(buffer) > _MERGED_FRAMES or not heap:
            pairs, counts = merge_counts(buffer)
            n_complete = (
                np.searchsorted(pairs, heap[0][0] << ID_BITS) if heap else len(pairs)
            )
            buffer = [(pairs[n_complete:], counts[n_complete:])]
            if n_complete:
                yield pairs[:n_complete], counts[:n_complete]


def flag_max_counts(totals: Iterable[Block]) -> Iterator[Block]:
    """Add a column that flags the maximum counts among pairs with the same first id."""
    for pairs, counts in totals:
        group_offsets = run_offsets(pairs >> ID_BITS)
        max_counts = np.repeat(
            np.maximum.reduceat(counts, group_offsets[:-1]), np.diff(group_offsets)
        )
        yield pairs, counts, counts == max_counts


class RunCursor:
    """Cursor for merge-joining a run with a sorted stream of blocks that contains all its pairs."""

    def __init__(self, run: Iterator[Block]):
        self._run = run
        self._ahead = np.zeros(0, np.int64)

    def share_of(self, block: Block) -> Block:
        """Filter the stream's next ``block`` to the pairs that appear in this run."""
        last_pair = block[0][-1]
        while not len(self._ahead) or self._ahead[-1] < last_pair:
            if (frame := next(self._run, None)) is None:
                break
            self._ahead = np.append(self._ahead, frame[0])
        run_pairs, self._ahead = np.split(
            self._ahead, [np.searchsorted(self._ahead, last_pair, "right")]
        )
        indices = np.searchsorted(block[0], run_pairs)
        return [column[indices] for column in block]
