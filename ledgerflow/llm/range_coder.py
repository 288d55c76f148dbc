"""An adaptive range coder for token ids that mixes predictions of orders 0, 1 and 2.

The probability of an id is a weighted sum of three predictions: its frequency so far (order 0), and whether it is
the id predicted from the previous id (order 1) or the previous two (order 2). The weights are learned online,
separately for each combination of the two contexts' confidence levels.

A sequence is split into equal-length lanes that are processed in lockstep, so each step is vectorized. All lanes
share one model, which is reset for every sequence, and each lane has its own 64-bit range coder. Only integer
arithmetic is used, so decoding is deterministic across platforms.

A stream holds the digit count of each lane (16 bits each), followed by the lanes' digits (32 bits each), all
little-endian.
"""

import numpy as np

from ledgerflow.llm.arrays import lengths_to_offsets

IDS_PER_LANE = 512
MAX_VOCAB_SIZE = 1 << 19

# Probabilities are fixed-point fractions of 2^28: a weight out of 2^8 times a frequency out of 2^20.
_WEIGHT_BITS, _FREQUENCY_BITS = 8, 20
_PRECISION = _WEIGHT_BITS + _FREQUENCY_BITS
_CONTEXT_BITS = 19
_CONFIDENCE_BITS = 3
_MAX_CONFIDENCE = (1 << _CONFIDENCE_BITS) - 1
# Frequencies and weights converge quickly, so they are refreshed at increasing intervals.
_REFRESH_AFTER = (2, 8, 32, 96, 224)
_RADIX = np.uint64(1 << 32)


def encode(ids: np.ndarray, vocab_size: int) -> bytes:
    """Compress a non-empty array of token ids in the range ``[0, vocab_size)``."""
    if not 0 <= ids.min() <= ids.max() < vocab_size <= MAX_VOCAB_SIZE:
        raise ValueError(
            f"Ids must lie within a vocabulary of at most {MAX_VOCAB_SIZE} tokens"
        )
    n_lanes, n_steps = _compute_lane_shape(len(ids))
    ids_by_step = np.resize(ids, (n_lanes, n_steps)).T.astype(np.int32, order="C")
    model = _ContextMixer(vocab_size, n_lanes)
    low, width, carry = (
        np.zeros(n_lanes, np.uint64),
        ~np.zeros(n_lanes, np.uint64),
        np.zeros(n_lanes, bool),
    )
    emitted = []
    digit_counts = np.zeros(n_lanes, np.int64)

    def emit_digits(lanes: np.ndarray) -> None:
        emitted.append(
            (lanes, digit_counts[lanes], (low[lanes] >> 32) + carry[lanes] * _RADIX)
        )
        low[lanes] <<= 32
        width[lanes] <<= 32
        carry[lanes] = False
        digit_counts[lanes] += 1

    for step_ids in ids_by_step:
        model.predict()
        start, size = model.observe(step_ids)
        width >>= _PRECISION
        increment = width * start
        low += increment
        carry |= low < increment
        width *= size
        emit_digits(np.flatnonzero(width < _RADIX))
    for _ in range(2):
        emit_digits(np.arange(n_lanes))

    offsets = lengths_to_offsets(digit_counts)
    digits = np.empty(offsets[-1], np.uint64)
    for lanes, positions, values in emitted:
        digits[offsets[lanes] + positions] = values
    while len(overflow_indices := np.flatnonzero(digits >= _RADIX)):
        digits[overflow_indices] -= _RADIX
        digits[overflow_indices - 1] += 1
    return digit_counts.astype("<u2").tobytes() + digits.astype("<u4").tobytes()


def decode(stream: bytes, n_tokens: int, vocab_size: int) -> np.ndarray:
    """Decompress ``n_tokens`` token ids from a stream produced by ``encode``."""
    n_lanes, n_steps = _compute_lane_shape(n_tokens)
    digits = np.frombuffer(stream, "<u4", offset=2 * n_lanes).astype(np.uint64)
    cursor = lengths_to_offsets(np.frombuffer(stream, "<u2", n_lanes))[:-1] + 2
    code = digits[cursor - 2] << 32 | digits[cursor - 1]
    width = ~np.zeros(n_lanes, np.uint64)
    model = _ContextMixer(vocab_size, n_lanes)
    ids_by_step = np.empty((n_steps, n_lanes), np.int32)
    for step in range(n_steps):
        model.predict()
        width >>= _PRECISION
        ids_by_step[step] = step_ids = model.id_at((code // width).astype(np.int32))
        start, size = model.observe(step_ids)
        code -= width * start
        width *= size
        renorm_lanes = np.flatnonzero(width < _RADIX)
        code[renorm_lanes] = code[renorm_lanes] << 32 | digits[cursor[renorm_lanes]]
        width[renorm_lanes] <<= 32
        cursor[renorm_lanes] += 1
    return ids_by_step.T.ravel()[:n_tokens]


def _compute_lane_shape(n_tokens: int) -> tuple[int, int]:
    n_lanes = -(-n_tokens // IDS_PER_LANE)
    return n_lanes, -(-n_tokens // n_lanes)


class _ContextMixer:
    """Context-mixing model. Each step calls ``predict``, optionally ``id_at``, then ``observe``, across all lanes.

    For each context, a table stores the predicted next id and a confidence counter. A hit raises the confidence; a
    miss lowers it or, if it is already zero, replaces the id. Two-row arrays hold order 1 and order 2.
    """

    def __init__(self, vocab_size: int, n_lanes: int):
        self._table = np.zeros((1 << _CONTEXT_BITS) + vocab_size, np.int32)
        self._contexts = np.zeros((2, n_lanes), np.intp)
        self._last, self._before_last = np.zeros((2, n_lanes), np.int32)
        self._counts = np.zeros(vocab_size, np.int64)
        # Hit counts per confidence state: neither order, order 1 only, order 2 only, both.
        self._outcomes = np.zeros((2 << 2 * _CONFIDENCE_BITS, 4), np.int64)
        self._pending: list[tuple[np.ndarray, np.ndarray]] = []
        self._steps = 0
        self._refresh()

    def predict(self) -> None:
        self._contexts[0] = self._last + (1 << _CONTEXT_BITS)
        self._contexts[1] = (self._before_last * 0x61C88647 >> 8 ^ self._last) & (
            1 << _CONTEXT_BITS
        ) - 1
        entries = self._table.take(self._contexts)
        self._expected, self._confidence = (
            entries >> _CONFIDENCE_BITS,
            entries & _MAX_CONFIDENCE,
        )
        orders_agree = self._expected[0] == self._expected[1]
        self._state = (
            self._confidence[0] << _CONFIDENCE_BITS | self._confidence[1]
        ) << 1 | orders_agree
        self._masses = self._masses_by_state.take(self._state, axis=1)
        self._scale = (1 << _PRECISION) - self._masses[0] - self._masses[
            1
        ] >> _FREQUENCY_BITS

    def id_at(self, cdf_values: np.ndarray) -> np.ndarray:
        """Return the id whose cumulative probability interval contains each value."""
        starts = self._scale * self._cumulative.take(self._expected)
        order1_first = self._expected[0] <= self._expected[1]
        starts[0] += self._masses[1] * ~order1_first
        starts[1] += self._masses[0] * order1_first
        # Subtracting the order-1 and order-2 mass below each value leaves a position in the order-0 distribution.
        mass_below = np.minimum(np.maximum(cdf_values, starts) - starts, self._masses)
        if self._id_of_slot is None:
            all_ids = np.arange(
                len(self._counts), dtype=np.min_scalar_type(len(self._counts))
            )
            self._id_of_slot = np.repeat(all_ids, self._frequencies)
        slots = (cdf_values - mass_below[0] - mass_below[1]).view(
            np.uint32
        ) // self._scale.view(np.uint32)
        return self._id_of_slot.take(slots).astype(np.int32)

    def observe(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of each id's current probability interval, and update the model with the ids."""
        hits = (self._expected == ids).astype(np.int32)
        indices = ids.astype(np.intp)
        mass_below = self._masses * (self._expected < ids)
        hit_mass = self._masses * hits
        start = (
            self._scale * self._cumulative.take(indices) + mass_below[0] + mass_below[1]
        )
        size = self._scale * self._frequencies.take(indices) + hit_mass[0] + hit_mass[1]
        self._learn(ids, hits)
        return start.astype(np.uint64), size.astype(np.uint64)

    def _learn(self, ids: np.ndarray, hits: np.ndarray) -> None:
        confidence = self._confidence + 5 * hits - 1
        # Branchless select: the sign-extended confidence is a mask that picks the new id when negative.
        expected = self._expected ^ (self._expected ^ ids) & confidence >> 31
        # When lanes share a context, the last write wins.
        self._table.put(
            self._contexts,
            expected << _CONFIDENCE_BITS | confidence.clip(0, _MAX_CONFIDENCE),
        )
        self._before_last, self._last = self._last, ids
        self._steps += 1
        if self._steps <= _REFRESH_AFTER[-1]:
            self._pending.append((ids, 4 * self._state + hits[0] + 2 * hits[1]))
        if self._steps in _REFRESH_AFTER:
            self._refresh()

    def _refresh(self) -> None:
        """Recompute the order-0 frequencies and the mixing weights."""
        if self._pending:
            ids, outcomes = map(np.concatenate, zip(*self._pending, strict=True))
            self._counts += np.bincount(ids, minlength=len(self._counts))
            self._outcomes += np.bincount(
                outcomes, minlength=self._outcomes.size
            ).reshape(-1, 4)
            self._pending = []
        smoothed = 16 * self._counts + 1
        self._frequencies = (
            1 + smoothed * ((1 << _FREQUENCY_BITS) - len(smoothed)) // smoothed.sum()
        ).astype(np.int32)
        self._cumulative, self._id_of_slot = (
            lengths_to_offsets(self._frequencies).astype(np.int32),
            None,
        )

        neither, order1_only, order2_only, both = self._outcomes.T
        scores = np.stack(
            [2 * neither + 4, 2 * order1_only + both + 1, 2 * order2_only + both + 1]
        )
        weights = scores[1:] * ((1 << _WEIGHT_BITS) - 1) // scores.sum(axis=0)
        self._masses_by_state = (weights << _FREQUENCY_BITS).astype(np.int32)
