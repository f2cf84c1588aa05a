"""Locality-sensitive hashing onto the E8 lattice.

See Jégou et al., "Query Adaptative Locality Sensitive Hashing" (2008), and for the decoder Conway and Sloane, "Fast
Quantizing and Decoding Algorithms for Lattice Quantizers and Codes" (1982).
"""

from __future__ import annotations

import math
from itertools import product
from typing import NamedTuple

import numpy as np

from tillhouse.llm.arrays import mix64

# The 240 shortest vectors of E8, which are the offsets from a cell to its neighbours.
E8_ROOTS = np.array(
    [point for point in product((-1, 0, 1), repeat=8) if sum(map(abs, point)) == 2]
    + [point for point in product((-0.5, 0.5), repeat=8) if sum(point) % 2 == 0]
)

# Projections are scaled so that two vectors at the threshold differ by this much in a typical coordinate.
_THRESHOLD_STEP = 0.15
_TRIAL_PAIRS = 4000


class LatticeHash(NamedTuple):
    """Multi-probe LSH parameters. Each table projects vectors onto ``blocks`` copies of E8 and probes nearby cells."""

    scale: float
    blocks: int
    tables: int
    probes: int
    seed: int


def plan_hash_tables(
    num_vectors: int,
    min_cosine: float,
    recall: float,
    probes: int,
    cell_size: int,
    seed: int,
) -> LatticeHash:
    """Choose enough blocks for about ``cell_size`` unrelated vectors per cell, and enough tables to reach ``recall``.

    Collision probability depends only on the distance between two vectors, so it is estimated from random pairs.
    """
    rng = np.random.default_rng(seed)
    scale = _THRESHOLD_STEP / math.sqrt(2 - 2 * min_cosine)

    def estimate_collision_prob(stddev: float, num_blocks: int, probes: int) -> float:
        points = rng.uniform(0, 2, (_TRIAL_PAIRS, 8 * num_blocks))
        codes = _generate_coordinate_codes(rng, num_blocks)
        perturbed = points + rng.normal(0, stddev, points.shape)
        collisions = (
            _probe_cells(points, codes, probes)[:, :, None]
            == _probe_cells(perturbed, codes, probes)[:, None, :]
        )
        return (collisions.any(axis=(1, 2)).sum() + 1) / (_TRIAL_PAIRS + 2)

    false_positive_rate = estimate_collision_prob(scale * math.sqrt(2), 1, 0)
    num_blocks = max(
        2,
        math.ceil(
            math.log(cell_size / (max(num_vectors, 1) * (probes + 1)))
            / math.log(false_positive_rate)
        ),
    )
    num_tables = math.ceil(
        math.log(1 - recall)
        / math.log(1 - estimate_collision_prob(_THRESHOLD_STEP, num_blocks, probes))
    )
    return LatticeHash(scale, num_blocks, num_tables, probes, seed)


def cells(plan: LatticeHash, unit_vectors: np.ndarray) -> np.ndarray:
    """Return the 64-bit IDs of each unit vector's own cell and probed cells across all hash tables."""
    rng = np.random.default_rng([plan.seed, 1])
    cell_ids = []
    for _ in range(plan.tables):
        projection = rng.normal(0, plan.scale, (unit_vectors.shape[1], 8 * plan.blocks))
        points = unit_vectors @ projection + rng.uniform(0, 2, 8 * plan.blocks)
        table_salt = rng.integers(2**64, dtype=np.uint64)
        cell_ids.append(
            mix64(
                _probe_cells(
                    points, _generate_coordinate_codes(rng, plan.blocks), plan.probes
                ).view(np.uint64)
                ^ table_salt
            )
        )
    return np.hstack(cell_ids)


def find_nearest_lattice_points(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 lattice point for each row.

    E8 consists of the integer points with an even sum, plus the same points shifted by 0.5 in every coordinate.
    """
    integer_points = _nearest_with_even_sum(points)
    half_integer_points = _nearest_with_even_sum(points - 0.5) + 0.5
    integer_is_nearer = ((points - integer_points) ** 2).sum(axis=1) <= (
        (points - half_integer_points) ** 2
    ).sum(axis=1)
    return np.where(integer_is_nearer[:, None], integer_points, half_integer_points)


def _nearest_with_even_sum(points: np.ndarray) -> np.ndarray:
    rounded = np.rint(points)
    odd_rows = np.flatnonzero(rounded.sum(axis=1) % 2)
    max_error_dims = np.abs(points[odd_rows] - rounded[odd_rows]).argmax(axis=1)
    rounded[odd_rows, max_error_dims] += np.where(
        points[odd_rows, max_error_dims] >= rounded[odd_rows, max_error_dims], 1, -1
    )
    return rounded


def _generate_coordinate_codes(rng: np.random.Generator, num_blocks: int) -> np.ndarray:
    return rng.integers(-(2**63), 2**63, (num_blocks, 8))


def _probe_cells(points: np.ndarray, codes: np.ndarray, probes: int) -> np.ndarray:
    """Return each point's cell ID followed by the IDs of its ``probes`` nearest neighbouring cells.

    A cell ID is linear in the cell's coordinates, so neighbouring IDs can be computed by adding offsets.
    """
    centres = find_nearest_lattice_points(points.reshape(-1, 8))
    cell_ids = (2 * centres).astype(np.int64).reshape(len(points), -1) @ codes.reshape(
        -1, 1
    )
    probe_scores = ((points.reshape(-1, 8) - centres) @ E8_ROOTS.T).reshape(
        len(points), -1
    )
    id_offsets = (codes @ (2 * E8_ROOTS).astype(np.int64).T).ravel()
    return np.hstack(
        [
            cell_ids,
            cell_ids
            + id_offsets[np.argpartition(-probe_scores, probes, axis=1)[:, :probes]],
        ]
    )
