"""Multiprobe cross-polytope LSH for angular distance.

Each hash applies a random rotation to a vector and returns the nearest signed axis. The rotation is
approximated by three Hadamard transforms with random sign flips. Each table concatenates several
hashes, and a vector also probes the next-closest buckets.

See Andoni et al., "Practical and optimal LSH for angular distance" (NIPS 2015).
"""

import math
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np

# With fewer dimensions, there are too few signed Hadamard transforms to approximate random rotations.
MIN_DIMENSIONS = 32
# Computing this many dot products for a vector costs about as much as shuffling it one more time.
VECTORS_PER_BUCKET = 1024
NUM_TRIAL_PAIRS = 2000
VALUES_PER_BATCH = 1 << 18


def hadamard_transform(values: np.ndarray) -> np.ndarray:
    """Apply the unnormalized fast Walsh-Hadamard transform along axis 0 (a power of two in length)."""
    values, stride = values.copy(), 1
    while stride < len(values):
        upper, lower = values.reshape(len(values) // (2 * stride), 2, -1).swapaxes(0, 1)
        upper[...], lower[...] = upper + lower, upper - lower
        stride *= 2
    return values


@dataclass(frozen=True)
class PolytopeIndex:
    """LSH index with `tables` hash tables, each using `hashes` hashes and probing `probes` buckets."""

    dimensions: int
    hashes: int
    tables: int
    probes: int = 2
    seed: int = 0

    @classmethod
    def sized_for(
        cls, num_vectors: int, vector_dim: int, cosine: float, recall: float
    ) -> "PolytopeIndex":
        """Build an index in which vectors with similarity `cosine` collide with probability `recall`.

        Hashes are added until a vector is expected to share its primary bucket with at most
        `VECTORS_PER_BUCKET` of `num_vectors` unrelated vectors. The number of tables is then set to
        reach the target recall. Both collision rates are estimated by sampling random vectors.
        """
        dimensions = max(MIN_DIMENSIONS, 1 << (vector_dim - 1).bit_length())
        single_table = cls(dimensions, hashes=1, tables=1)
        while single_table._strangers_at_home(num_vectors) > VECTORS_PER_BUCKET:
            single_table = replace(single_table, hashes=single_table.hashes + 1)
        num_tables = math.log(1 - recall) / math.log(
            1 - single_table._meeting_rate(cosine)
        )
        return replace(single_table, tables=math.ceil(num_tables))

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return positive bucket IDs indexed by (vector, table, probe). Probe 0 is the primary bucket."""
        batch_size = max(
            1, VALUES_PER_BATCH // (self.dimensions * self.tables * self.hashes)
        )
        buckets = np.empty((len(vectors), self.tables, self.probes), np.int64)
        for start in range(0, len(vectors), batch_size):
            batch_slice = slice(start, start + batch_size)
            buckets[batch_slice] = self._codes(self._rotated(vectors[batch_slice]))
        return buckets * self.tables + np.arange(self.tables)[:, None] + 1

    @cached_property
    def _signs(self) -> np.ndarray:
        shape = (3, self.dimensions, self.hashes, 1, self.tables)
        signs = np.random.default_rng(self.seed).choice([-1, 1], shape)
        return (signs / math.sqrt(self.dimensions)).astype(np.float32)

    def _rotated(self, vectors: np.ndarray) -> np.ndarray:
        """Return rotated coordinates indexed by (hash, vector, table, axis)."""
        rotated = vectors.T.astype(np.float32)[:, None, :, None]
        for signs in self._signs:
            rotated = hadamard_transform(rotated * signs)
        return np.ascontiguousarray(np.moveaxis(rotated, 0, -1))

    def _codes(self, rotated: np.ndarray) -> np.ndarray:
        """Return the best probe codes (one axis per hash), ranked by squared gaps to the top axes."""
        shape = (*rotated.shape[1:3], -1)
        codes, costs = np.zeros((*shape[:2], 1), np.int64), np.zeros(
            (*shape[:2], 1), np.float32
        )
        for coordinates in rotated:
            top_axes = np.argsort(-np.abs(coordinates))[..., : self.probes]
            top_coords = np.take_along_axis(coordinates, top_axes, -1)
            vertices = 2 * top_axes + (top_coords < 0)
            gaps = np.abs(top_coords[..., :1]) - np.abs(top_coords)
            codes = (
                codes[..., None] * 2 * self.dimensions + vertices[..., None, :]
            ).reshape(shape)
            costs = (costs[..., None] + gaps[..., None, :] ** 2).reshape(shape)
            best_probes = np.argsort(costs, kind="stable")[..., : self.probes]
            codes, costs = (
                np.take_along_axis(values, best_probes, -1) for values in (codes, costs)
            )
        return codes

    def _strangers_at_home(self, num_vectors: int) -> float:
        """Estimate how many of `num_vectors` random vectors share a vector's primary bucket.

        The estimate accounts for uneven bucket sizes.
        """
        num_samples = max(
            NUM_TRIAL_PAIRS, math.isqrt(100 * num_vectors // VECTORS_PER_BUCKET)
        )
        rng = np.random.default_rng(self.seed + 2)
        primary_buckets = self.buckets(
            rng.standard_normal((num_samples, self.dimensions), np.float32)
        )[:, 0, 0]
        bucket_sizes = np.unique(primary_buckets, return_counts=True)[1]
        return (
            num_vectors
            * float((bucket_sizes * (bucket_sizes - 1)).sum())
            / num_samples**2
        )

    def _meeting_rate(self, cosine: float) -> float:
        """Estimate the collision probability for vector pairs with this cosine similarity.

        A pair collides if either vector probes the other's primary bucket.
        """
        shape = (2, NUM_TRIAL_PAIRS, self.dimensions)
        base, orthogonal = np.random.default_rng(self.seed + 1).normal(size=shape)
        base /= np.linalg.norm(base, axis=1, keepdims=True)
        orthogonal -= (orthogonal * base).sum(axis=1, keepdims=True) * base
        orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
        a = self.buckets(base)
        b = self.buckets(cosine * base + math.sqrt(1 - cosine**2) * orthogonal)
        num_collisions = ((a == b[..., :1]) | (b == a[..., :1])).any(axis=(1, 2)).sum()
        return (num_collisions + 1) / (NUM_TRIAL_PAIRS + 2)
