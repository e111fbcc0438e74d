"""Vectorised word tokenization for batches of texts, with no per-word Python loop."""

import sys
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash

from tenuremart.llm.arrays import to_binary_array, flatten_bytes, sizes_to_offsets


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch. Text `i` spans `entries[offsets[i]:offsets[i + 1]]`."""

    vocabulary: pa.Array
    entries: np.ndarray
    offsets: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )
        return hashes[self.entries]

    def respelled(self, replacements: pa.Array) -> "Words":
        """Return a copy with each vocabulary entry mapped to its replacement."""
        encoded = replacements.dictionary_encode()
        return Words(
            encoded.dictionary, encoded.indices.to_numpy()[self.entries], self.offsets
        )

    def lowered(self) -> "Words":
        """Return a copy with all words lowercased."""
        return self.respelled(pc.utf8_lower(self.vocabulary))


def split_words(
    texts: pa.Array, is_word_byte: Callable[[np.ndarray], np.ndarray]
) -> Words:
    """Split texts into maximal runs of bytes matching `is_word_byte`. Words never span texts."""
    data, offsets = flatten_bytes(texts)
    word_mask = is_word_byte(data)
    is_word_start = word_mask.copy()
    is_word_start[1:] &= ~word_mask[:-1]
    text_starts = offsets[offsets < len(data)]
    is_word_start[text_starts] = word_mask[text_starts]
    word_bytes = data[word_mask]
    byte_offsets = np.append(np.flatnonzero(is_word_start[word_mask]), len(word_bytes))
    encoded = (
        to_binary_array(word_bytes, byte_offsets)
        .view(pa.large_string())
        .dictionary_encode()
    )
    word_offsets = np.searchsorted(np.flatnonzero(is_word_start), offsets)
    return Words(encoded.dictionary, encoded.indices.to_numpy(), word_offsets)


def not_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes that are not ASCII whitespace (space, or tab to carriage return)."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def alphanumeric(data: np.ndarray) -> np.ndarray:
    """Return a byte mask of Unicode letters, combining marks and digits. Requires valid UTF-8."""
    mask = ((data | 0x20) - ord("a") < 26) | (data - ord("0") < 10)
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    mask[non_ascii] = _build_word_char_table()[code_points][
        sizes_to_offsets(data[non_ascii] >= 0xC0)[1:] - 1
    ]
    return mask


@cache
def _build_word_char_table() -> np.ndarray:
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    all_chars = code_points.tobytes().decode("utf-32-le", "surrogatepass")
    table = np.zeros(len(code_points), bool)
    for match in regex.finditer(r"[\p{L}\p{M}\p{N}]+", all_chars):
        table[match.start() : match.end()] = True
    return table
