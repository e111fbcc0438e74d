"""Shingle sets, MinHash LSH bands, and odd sketches of MinHash samples.

An odd sketch flips one bit per sample. Samples shared by two documents cancel out in the XOR of
their sketches, so the remaining set bits estimate how many samples differ. The estimate is most
precise at high similarities. See Mitzenmacher, Pagh and Pham, "Efficient estimation for high
similarities using odd sketches" (WWW 2014).
"""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tenuremart.llm import arrays
from tenuremart.llm.words import not_space, split_words

SIGNATURE_SCHEMA = (
    "n_shingles long, fingerprint binary, bands array<long>, sketch array<long>"
)


def compute_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct word n-grams, and per-text offsets.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with at least one word but
    fewer than `shingle_words` produces a single shingle.
    """
    words = split_words(pc.ascii_lower(texts), not_space)
    word_counts = np.diff(words.offsets)
    # Zero-pad each text so that shingles do not cross text boundaries.
    padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], shingle_words), 0)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    starts = words.offsets[:-1] + shingle_words * np.arange(len(texts))
    text_indices, positions = arrays.expand_ranges(starts, starts + shingle_counts)
    shingles = arrays.mixed(arrays.hash_ngrams(padded, shingle_words)[positions]).view(
        np.int64
    )
    for start, stop in pairwise(arrays.sizes_to_offsets(shingle_counts).tolist()):
        shingles[start:stop].sort()
    is_distinct = arrays.run_start_mask(text_indices, shingles)
    return shingles[is_distinct], np.searchsorted(
        text_indices[is_distinct], np.arange(len(texts) + 1)
    )


@dataclass(frozen=True)
class Sketcher:
    """Computes signatures for finding document pairs with Jaccard similarity >= `threshold`.

    For a pair exactly at the threshold, the probability of sharing no band is at most `miss_rate`,
    and the sketch filter rejects it only if the estimate is `margin` standard errors too low.
    """

    shingle_words: int
    threshold: float
    samples: int = 256
    sketch_bits: int = 512
    miss_rate: float = 1e-6
    margin: float = 5.5
    seed: int = 0

    @cached_property
    def banding(self) -> tuple[int, int]:
        """The LSH `(bands, rows)`, using the most rows per band that still satisfies `miss_rate`."""
        for rows in range(self.samples, 0, -1):
            for bands in range(1, self.samples // rows + 1):
                if (1 - self.threshold**rows) ** bands <= self.miss_rate:
                    return bands, rows
        raise ValueError(
            f"A threshold of {self.threshold} needs more than {self.samples} samples."
        )

    def similarity(self, differing_bits: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from the Hamming distance between two sketches."""
        parity_bias = np.maximum(1 - 2 * differing_bits / self.sketch_bits, 1e-300)
        return np.maximum(
            1 + self.sketch_bits / (4 * self.samples) * np.log(parity_bias), 0
        )

    @cached_property
    def max_differing_bits(self) -> int:
        """The maximum Hamming distance allowed between the sketches of a candidate pair."""
        load = 8 * self.samples * (1 - self.threshold) / self.sketch_bits
        sketch_variance = (
            self.sketch_bits * (math.expm1(load) - load) / (4 * self.samples) ** 2
        )
        sampling_variance = self.threshold * (1 - self.threshold) / self.samples
        min_similarity = self.threshold - self.margin * math.sqrt(
            sketch_variance + sampling_variance
        )
        return int(
            (
                self.similarity(np.arange(1, self.sketch_bits + 1)) >= min_similarity
            ).sum()
        )

    def sign(self, texts: pa.Array) -> pa.Array:
        """Return a `SIGNATURE_SCHEMA` struct per text. Equal shingle sets have equal fingerprints."""
        shingles, offsets = compute_shingle_sets(texts, self.shingle_words)
        samples = self._samples(shingles, offsets)
        bands, rows = self.banding
        band_keys = samples[:, : bands * rows].reshape(-1, bands, rows).sum(axis=2)
        shingle_sets = (
            shingles[start:stop] for start, stop in pairwise(offsets.tolist())
        )
        return arrays.to_struct_array(
            n_shingles=np.diff(offsets),
            fingerprint=pa.array(
                map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()
            ),
            bands=arrays.matrix_to_lists(band_keys.view(np.int64)),
            sketch=arrays.matrix_to_lists(self._fold(samples)),
        )

    def _samples(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each set's MinHash samples, as hashes of the permutation index and its minimum."""
        multipliers = (
            np.random.default_rng(self.seed).integers(0, 2**32, self.samples, np.uint32)
            | 1
        )
        non_empty = np.flatnonzero(np.diff(offsets))
        starts = offsets[non_empty]
        values = shingles.astype(np.uint32) | 1
        permuted = np.empty_like(values)
        min_hashes = np.zeros((len(offsets) - 1, self.samples), np.uint64)
        for sample, multiplier in enumerate(multipliers):
            np.multiply(values, multiplier, out=permuted)
            min_hashes[non_empty, sample] = np.minimum.reduceat(permuted, starts)
        return arrays.mixed(
            min_hashes + (np.arange(self.samples, dtype=np.uint64) << 32)
        )

    def _fold(self, samples: np.ndarray) -> np.ndarray:
        bit_indices = (samples % self.sketch_bits).astype(np.int64)
        bit_indices += self.sketch_bits * np.arange(len(samples))[:, None]
        flip_counts = np.bincount(
            bit_indices.ravel(), minlength=len(samples) * self.sketch_bits
        )
        return (
            np.packbits(flip_counts & 1)
            .view(np.int64)
            .reshape(-1, self.sketch_bits // 64)
        )
