"""Locality-sensitive hashing on the E8 lattice (Conway and Sloane, 1982; Jegou et al., 2008)."""

import math
from dataclasses import dataclass, replace
from itertools import combinations, product

import numpy as np

_ROWS_PER_STEP = 256
_TRIALS = 2000

# Shuffling a vector for one more table costs as much as this many false positives in its home cell.
_FALSE_CANDIDATES_PER_TABLE = 32


def nearest_points(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 points. E8 is the union of D8 and D8 shifted by 0.5 on every axis."""
    integer = _nearest_with_even_sum(points)
    half = _nearest_with_even_sum(points - 0.5) + 0.5
    distances = [
        np.square(points - x).sum(axis=-1, keepdims=True) for x in (integer, half)
    ]
    return np.where(distances[0] <= distances[1], integer, half)


def neighbour_steps() -> np.ndarray:
    """Return the 240 shortest vectors of E8, which are the offsets to adjacent Voronoi cells."""
    integer_steps = [
        sign_a * axis_a + sign_b * axis_b
        for axis_a, axis_b in combinations(np.eye(8), 2)
        for sign_a, sign_b in product((1, -1), repeat=2)
    ]
    half_steps = [step for step in product((0.5, -0.5), repeat=8) if sum(step) % 2 == 0]
    return np.array([*integer_steps, *half_steps])


@dataclass(frozen=True)
class LatticeHash:
    """Multi-probe LSH for unit vectors.

    Each table projects a vector into ``n_blocks`` random 8-dimensional spaces. The nearest lattice
    points in those spaces define its home cell, and the ``n_probes`` closest adjacent cells are
    also probed. Projections are scaled so that vectors at ``min_cosine`` lie ``spread`` apart in a
    block. With the defaults, recall is about 99% for such pairs and higher for more similar ones.
    """

    min_cosine: float
    n_tables: int = 8
    n_blocks: int = 3
    n_probes: int = 3
    spread: float = 0.22
    seed: int = 0

    def cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return cell keys indexed by vector, table and probe. Probe 0 is the home cell."""
        rng = np.random.RandomState([self.seed, unit_vectors.shape[1]])
        shape = (self.n_tables, self.n_blocks, 8)
        projection = rng.normal(
            0, self._scale, (unit_vectors.shape[1], math.prod(shape))
        )
        shift = rng.uniform(0, 2, shape)

        # A key is linear in the doubled coordinates, so a step to a neighbour adds a constant.
        multipliers = rng.randint(1 << 62, size=shape, dtype=np.int64) | 1
        table_keys = rng.randint(1 << 62, size=(self.n_tables, 1), dtype=np.int64)
        steps = neighbour_steps()
        key_deltas = (multipliers @ (2 * steps.T).astype(np.int64)).reshape(
            1, self.n_tables, -1
        )

        keys = np.zeros((len(unit_vectors), self.n_tables, 1 + self.n_probes), np.int64)
        for start in range(0, len(unit_vectors), _ROWS_PER_STEP):
            rows = slice(start, start + _ROWS_PER_STEP)
            points = (unit_vectors[rows] @ projection).reshape(-1, *shape) + shift
            centres = nearest_points(points)
            scores = ((points - centres).reshape(-1, 8) @ steps.T).reshape(
                len(points), shape[0], -1
            )
            for probe in range(1, 1 + self.n_probes):
                closest = scores.argmax(axis=-1, keepdims=True)
                np.put_along_axis(scores, closest, -np.inf, axis=-1)
                keys[rows, :, probe] = np.take_along_axis(key_deltas, closest, axis=-1)[
                    ..., 0
                ]
            keys[rows] += ((2 * centres).astype(np.int64) * multipliers).sum(
                axis=(2, 3)
            )[..., None]
        return keys + table_keys

    def refined_for(
        self, cosines: np.ndarray, n_non_matches: np.ndarray
    ) -> "LatticeHash":
        """Return the lowest-cost hash configuration with the same recall.

        ``n_non_matches`` counts a vector's non-matching vectors at each of ``cosines``. Each extra
        block removes most false positives but loses some recall, which extra tables restore.
        """
        collision_probs = np.array([*map(self._block_chance, cosines)])

        def estimate_cost(hasher: LatticeHash) -> float:
            n_false_positives = n_non_matches @ collision_probs**hasher.n_blocks
            return hasher.n_tables * (_FALSE_CANDIDATES_PER_TABLE + n_false_positives)

        best = self
        log_miss = self.n_tables * self._log_miss_per_table()
        while (
            log_miss
            and estimate_cost(best) > (best.n_tables + 1) * _FALSE_CANDIDATES_PER_TABLE
        ):
            refined = replace(best, n_blocks=best.n_blocks + 1)
            refined = replace(
                refined, n_tables=math.ceil(log_miss / refined._log_miss_per_table())
            )
            if estimate_cost(refined) >= estimate_cost(best):
                break
            best = refined
        return best

    @property
    def _scale(self) -> float:
        return (
            self.spread / math.sqrt(max(2 - 2 * self.min_cosine, 1e-6)) / math.sqrt(8)
        )

    def _block_chance(self, cosine: float) -> float:
        """Estimate the per-block collision probability of two vectors at the given ``cosine``."""
        rng = np.random.RandomState(self.seed)
        points = rng.uniform(0, 2, (_TRIALS, 8))
        noise = rng.normal(0, self._scale * math.sqrt(2 - 2 * cosine), points.shape)
        return (
            (nearest_points(points) == nearest_points(points + noise))
            .all(axis=1)
            .mean()
        )

    def _log_miss_per_table(self) -> float:
        """Estimate a table's log miss probability for a pair at ``min_cosine`` by simulation."""
        bases, _ = np.linalg.qr(
            np.random.RandomState(self.seed).normal(size=(_TRIALS, 64, 2))
        )
        rotation = [self.min_cosine, math.sqrt(1 - self.min_cosine**2)]
        a = self.cells(bases[..., 0])
        b = self.cells(bases @ rotation)
        collisions = ((a == b[..., :1]) | (b == a[..., :1])).any(axis=-1)
        return math.log1p(-collisions.sum() / (collisions.size + 1))


def _nearest_with_even_sum(points: np.ndarray) -> np.ndarray:
    """Round to D8: if the sum is odd, round the coordinate with the largest error the other way."""
    rounded = np.rint(points)
    errors = points - rounded
    has_max_error = np.arange(8) == np.abs(errors).argmax(axis=-1, keepdims=True)
    is_odd = rounded.sum(axis=-1, keepdims=True) % 2 == 1
    return rounded + np.copysign(has_max_error & is_odd, errors)
