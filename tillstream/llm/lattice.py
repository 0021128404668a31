"""Multi-probe locality-sensitive hashing (LSH) of unit vectors on the E8 lattice.

Each table randomly projects a unit vector into eight-dimensional blocks and decodes each block to its
nearest lattice point (Conway and Sloane, 1982). Those points identify the vector's *primary* cell, where
it is indexed. As a query, it also *probes* the closest neighboring cells. Two vectors collide if the
primary cell of one is among the cells of the other.
"""

import math
from itertools import product

import numpy as np

# The mean squared error per dimension of quantizing to E8.
_QUANTIZATION_ERROR = 929 / 12960
_CELL_POPULATION = 256
_BITS_PER_BLOCK = 10
_PROBES_PER_BLOCK = 2
_TRIAL_PAIRS = 4000
# Unit vectors and projections are rounded to this fixed-point grid, so their products are exact. A vector
# thus hashes to the same cells in every task, regardless of floating-point summation order.
_GRID = 2.0**16


def shortest_vectors() -> np.ndarray:
    """Return the 240 offsets from a lattice point to its nearest neighbors."""
    offsets = np.array(
        [*product((-1, 0, 1), repeat=8), *product((-0.5, 0.5), repeat=8)]
    )
    return offsets[((offsets**2).sum(axis=1) == 2) & (offsets.sum(axis=1) % 2 == 0)]


def nearest_points(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 point to each 8-dimensional row: all integers or all half-integers, with an even sum."""
    integer = _nearest_with_even_sum(points)
    half_integer = _nearest_with_even_sum(points - 0.5) + 0.5
    integer_is_nearer = ((points - integer) ** 2).sum(axis=1) <= (
        (points - half_integer) ** 2
    ).sum(axis=1)
    return np.where(integer_is_nearer[:, None], integer, half_integer)


class LatticeTables:
    """LSH tables for `vector_count` vectors in which a pair at `min_cosine` collides with probability `recall`.

    Cells shrink as the vector count grows, so that each holds a few hundred unrelated vectors. The number
    of tables is derived from the single-table collision rate of simulated pairs at the threshold.
    """

    def __init__(
        self,
        vector_count: int,
        dim: int,
        min_cosine: float,
        recall: float,
        seed: int = 0,
    ):
        if not (0 < min_cosine <= 1 and 0 < recall < 1):
            raise ValueError("the cosine must lie in (0, 1] and the recall in (0, 1)")
        rng = np.random.default_rng(seed)
        bits = math.log2(max(4, vector_count / _CELL_POPULATION))
        self.width = dim
        self._blocks = math.ceil(bits / _BITS_PER_BLOCK)
        self.cells_per_table = 1 + _PROBES_PER_BLOCK * self._blocks
        # Unrelated vectors share a block's lattice point with a probability of about (4 pi (scale^2 + error))^-4.
        self._scale = math.sqrt(
            2 ** (bits / self._blocks / 4) / (4 * math.pi) - _QUANTIZATION_ERROR
        )
        self._steps = shortest_vectors()
        self._mixers = rng.integers(-(2**63), 2**63, (self._blocks, 8)) | 1

        self.tables = math.ceil(
            math.log(1 - recall) / math.log(1 - self._meeting_rate(min_cosine, rng))
        )
        self._projections = np.rint(
            rng.normal(size=(self.tables, dim, 8 * self._blocks)) * _GRID
        )
        self._shifts = rng.uniform(0, 2, (self.tables, 8 * self._blocks))

    def cells(self, unit_vectors: np.ndarray, table: int) -> np.ndarray:
        """Return a row of cell keys for each unit vector: its primary cell, then the cells it probes."""
        projected = np.rint(unit_vectors * _GRID) @ self._projections[table]
        return self._cells_around(
            projected * (self._scale / _GRID**2) + self._shifts[table]
        )

    def _cells_around(self, points: np.ndarray) -> np.ndarray:
        blocks = points.reshape(-1, 8)
        nearest = nearest_points(blocks)
        # Keys are linear in the coordinates, so moving to a neighbor adds a constant offset.
        primary_cell = (2 * nearest).astype(np.int64).reshape(
            points.shape
        ) @ self._mixers.ravel()
        key_offsets = (self._mixers @ (2 * self._steps).astype(np.int64).T).ravel()
        probe_scores = (np.rint((blocks - nearest) * _GRID) @ self._steps.T).reshape(
            len(points), len(key_offsets)
        )
        cells = [primary_cell]
        while len(cells) < self.cells_per_table:
            best_probe = probe_scores.argmax(axis=1)
            probe_scores[np.arange(len(points)), best_probe] = -np.inf
            cells.append(primary_cell + key_offsets[best_probe])
        return np.column_stack(cells)

    def _meeting_rate(self, cosine: float, rng: np.random.Generator) -> float:
        """Conservatively estimate the single-table collision probability of pairs at this cosine similarity."""
        base, orthogonal = (
            rng.normal(size=(2, _TRIAL_PAIRS, 8 * self._blocks)) * self._scale
        )
        shifts = rng.uniform(0, 2, base.shape)
        rotated = cosine * base + math.sqrt(1 - cosine**2) * orthogonal
        base_cells = self._cells_around(base + shifts)
        rotated_cells = self._cells_around(rotated + shifts)
        collision_count = np.count_nonzero(
            visits(base_cells, rotated_cells) | visits(rotated_cells, base_cells)
        )
        return max(1.0, collision_count - math.sqrt(collision_count)) / _TRIAL_PAIRS


def visits(query_cells: np.ndarray, indexed_cells: np.ndarray) -> np.ndarray:
    """Return whether each query's cells include the primary cell of the corresponding indexed vector."""
    return (query_cells == indexed_cells[:, :1]).any(axis=1)


def _nearest_with_even_sum(points: np.ndarray) -> np.ndarray:
    rounded = np.rint(points)
    errors = points - rounded
    odd_rows = np.flatnonzero(rounded.sum(axis=1) % 2)
    max_error_dims = np.abs(errors[odd_rows]).argmax(axis=1)
    rounded[odd_rows, max_error_dims] += np.copysign(
        1, errors[odd_rows, max_error_dims]
    )
    return rounded
