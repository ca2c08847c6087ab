"""Arithmetic coding of a block of token ids using an adaptive mixture of three context orders.

A block is split into lanes of consecutive ids. Each lane has its own range coder, and all lanes
advance in lockstep so NumPy can vectorize each step. The lanes share one model, which is reset for
each block and adapts throughout it: contexts update at every step, while frequencies and mixing
weights lag by at most 40 steps. Integer-only arithmetic makes decoding identical on every platform.
"""

import math

import numpy as np

MAX_VOCABULARY = 1 << 18

_STEPS = 250
_RESCALING_STEPS = {1, 4, 16, *range(40, _STEPS, 40)}
_WORD_BITS = 32
_WORD_MASK = (1 << _WORD_BITS) - 1
_MIN_RANGE = 1 << 31

_WEIGHT_BITS = 8
_SLOT_BITS = 18
_N_CONTEXTS = 64

# Context table entry layout, from high to low bits: step, context hash tag, token id.
_STEP_SHIFT = 22
_ID_MASK = MAX_VOCABULARY - 1
_TAG_MASK = (1 << _STEP_SHIFT) - MAX_VOCABULARY
_MULTIPLIER = 0x61C88647


class _Mixture:
    """A weighted mixture of three predictors of each lane's next id, as ranges in ``2 ** bits``.

    Order 0 uses unigram frequencies. Orders 1 and 2 each assign their entire weight to the id that
    most recently followed the same one or two ids. Weights reflect each order's past accuracy in
    the same mixing context: the lane's recent order-2 hits, whether its order-2 context has been
    seen, and whether the two predictions agree.
    """

    def __init__(self, n_lanes: int, vocabulary_size: int):
        self._count_bits = max((vocabulary_size - 1).bit_length() + 4, 12)
        self.bits = self._count_bits + _WEIGHT_BITS
        self._step = 0
        self._counts = np.zeros(vocabulary_size, np.int64)
        self._wins = np.tile([8, 1, 1], (_N_CONTEXTS, 1))
        self._after_one = np.zeros(vocabulary_size, np.int32)
        self._after_two = np.zeros(1 << _SLOT_BITS, np.int32)
        self._last, self._context, self._hits = np.zeros((3, n_lanes), np.int32)
        self._rescale()
        self._predict()

    def range_of(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of each id's range.

        Probability mass from orders 1 and 2 is placed at the start of the predicted id's range.
        """
        start = self._weight * self._starts.take(ids)
        size = self._weight * self._sizes.take(ids)
        for pred, mass in self._bets:
            start += mass * (pred < ids)
            size += mass * (pred == ids)
        return start, size

    def id_at(self, points: np.ndarray) -> np.ndarray:
        """Return the ids whose ranges contain ``points``.

        Subtracts the probability mass of orders 1 and 2, then looks up the id in the order-0 table.
        """
        (pred_1, mass_1), (pred_2, mass_2) = self._bets
        start_1 = self._weight * self._starts.take(pred_1) + mass_2 * (pred_2 < pred_1)
        points = np.maximum(np.minimum(points, start_1), points - mass_1)
        start_2 = self._weight * self._starts.take(pred_2)
        points = np.maximum(np.minimum(points, start_2), points - mass_2)
        return self._id_of_count.take(points // self._weight)

    def learn(self, ids: np.ndarray) -> None:
        hit_1, hit_2 = (pred == ids for pred, _ in self._bets)
        best_orders = (hit_1 | hit_2).view(np.uint8) + hit_2
        np.add.at(self._counts, ids, 1)
        np.add.at(self._wins.ravel(), 3 * self._situation + best_orders, 1)

        # Keep the latest entry per context. If lanes collide within a step, keep the highest id.
        entries = ids | (self._step << _STEP_SHIFT)
        np.maximum.at(self._after_one, self._last, entries)
        np.maximum.at(self._after_two, self._slots, entries | self._tags)

        self._hits = (self._hits & 0b111) << 1 | hit_2
        self._last, self._context = ids, (self._last * _MULTIPLIER + ids) * _MULTIPLIER
        self._step += 1
        if self._step in _RESCALING_STEPS:
            self._rescale()
        self._predict()

    def _predict(self) -> None:
        self._slots = (self._context.view(np.uint32) >> (32 - _SLOT_BITS)).astype(
            np.intp
        )
        self._tags = (self._context << 8) & _TAG_MASK
        entries = self._after_two.take(self._slots)
        pred_1 = self._after_one.take(self._last) & _ID_MASK
        pred_2 = entries & _ID_MASK
        is_known = entries & _TAG_MASK == self._tags
        self._situation = (
            (self._hits << 1 | is_known) << 1 | (pred_1 == pred_2)
        ).astype(np.intp)
        self._weight, mass_1, mass_2 = (
            table.take(self._situation) for table in self._weights
        )
        self._bets = (pred_1, mass_1), (pred_2, mass_2)

    def _rescale(self) -> None:
        self._sizes = _quantize_frequencies(self._counts, self._count_bits).astype(
            np.int32
        )
        self._starts = np.cumsum(self._sizes, dtype=np.int32) - self._sizes
        self._id_of_count = np.repeat(
            np.arange(len(self._sizes), dtype=np.int32), self._sizes
        )
        total = 1 << _WEIGHT_BITS
        pred_weights = self._wins[:, 1:].T * (total - 1) // self._wins.sum(axis=1)
        weights = [
            total - pred_weights.sum(axis=0),
            *(pred_weights << self._count_bits),
        ]
        self._weights = [table.astype(np.int32) for table in weights]


def _quantize_frequencies(counts: np.ndarray, bits: int) -> np.ndarray:
    """Scale ``counts`` to positive integer frequencies that sum to ``2 ** bits``."""
    counts = counts if counts.any() else np.ones_like(counts)
    frequencies = 1 + counts * ((1 << bits) - len(counts)) // counts.sum()
    frequencies[counts.argmax()] += (1 << bits) - frequencies.sum()
    return frequencies


def _lane_shape(n_ids: int) -> tuple[int, int]:
    n_lanes = max(1, math.ceil(n_ids / _STEPS))
    return n_lanes, math.ceil(n_ids / n_lanes)


def encode(ids: np.ndarray, vocabulary_size: int) -> bytes:
    """Encode ``ids`` as 32-bit words, interleaved in the order the decoder's lanes read them."""
    if vocabulary_size > MAX_VOCABULARY or ((ids < 0) | (ids >= vocabulary_size)).any():
        raise ValueError(f"ids must lie in a vocabulary of at most {MAX_VOCABULARY}")
    n_lanes, n_steps = _lane_shape(len(ids))
    lanes = np.zeros((n_lanes, n_steps), np.int32)
    lanes.ravel()[: len(ids)] = ids
    model = _Mixture(n_lanes, vocabulary_size)

    # Each lane accumulates into its tail word. Carries propagate to its earlier words at the end.
    words = np.empty(n_lanes * (n_steps + 1), np.int64)
    prev_idx = np.empty(len(words), np.int32)
    tail_idx, n_words = np.arange(n_lanes), n_lanes
    low = np.zeros(n_lanes, np.int64)
    width = np.full(n_lanes, 1 << _WORD_BITS)
    for step_ids in map(np.ascontiguousarray, lanes.T):
        start, size = model.range_of(step_ids)
        unit = width >> model.bits
        low += unit * start
        width = unit * size
        renorm_lanes = np.flatnonzero(width < _MIN_RANGE)
        new_idx = np.arange(n_words, n_words + len(renorm_lanes))
        words[tail_idx[renorm_lanes]], prev_idx[new_idx] = (
            low[renorm_lanes],
            tail_idx[renorm_lanes],
        )
        tail_idx[renorm_lanes], low[renorm_lanes] = new_idx, 0
        width[renorm_lanes] <<= _WORD_BITS
        n_words += len(renorm_lanes)
        model.learn(step_ids)
    words[tail_idx] = low

    carry_idx = np.arange(n_words)
    while len(carry_idx := carry_idx[words[carry_idx] > _WORD_MASK]):
        carries = words[carry_idx] >> _WORD_BITS
        words[carry_idx] &= _WORD_MASK
        carry_idx = prev_idx[carry_idx]
        words[carry_idx] += carries
    return words[:n_words].astype("<u4").tobytes()


def decode(encoded: bytes, n_ids: int, vocabulary_size: int) -> np.ndarray:
    """Decode ``n_ids`` token ids from the output of ``encode``."""
    n_lanes, n_steps = _lane_shape(n_ids)
    decoded = np.empty((n_steps, n_lanes), np.int32)
    model = _Mixture(n_lanes, vocabulary_size)
    words = np.frombuffer(encoded, "<u4")
    n_read = n_lanes
    value = words[:n_lanes].astype(np.int64)
    width = np.full(n_lanes, 1 << _WORD_BITS)
    for step_ids in decoded:
        unit = width >> model.bits
        step_ids[:] = ids = model.id_at((value // unit).astype(np.int32))
        start, size = model.range_of(ids)
        value -= unit * start
        width = unit * size
        renorm_lanes = np.flatnonzero(width < _MIN_RANGE)
        value[renorm_lanes] = (
            value[renorm_lanes] << _WORD_BITS
            | words[n_read : n_read + len(renorm_lanes)]
        )
        width[renorm_lanes] <<= _WORD_BITS
        n_read += len(renorm_lanes)
        model.learn(ids)
    return decoded.T.ravel()[:n_ids]
