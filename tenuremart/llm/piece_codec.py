"""Encoding and decoding with a SentencePiece BPE vocabulary.

A merge cannot span two bytes that are never adjacent in any piece, so texts are split into short
segments at those boundaries. Only distinct, uncached segments are encoded by `merge_agenda`.
"""

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from tenuremart.llm import arrays
from tenuremart.llm.merge_agenda import MergeRules

SPACE_SYMBOL = "\u2581"
SENTINEL_CHAR = "\U0010ffff"
UNDECODABLE_BYTE = re.compile("[\udc80-\udcff]")
TOKEN_IDS_TYPE = pa.list_(pa.int32())

# When the segment cache exceeds this size, evict the newer half, which tends to be rarer.
CACHE_BYTES = 8 << 20


class PieceCodec:
    """Codec for a serialised byte-fallback model whose only normalisation is a leading space.

    Every newly encoded segment is validated against the sentencepiece library, as is every
    `check_stride`-th full text in a call. A mismatch raises `ValueError`.
    """

    def __init__(self, model: bytes, check_stride: int):
        self.library = processor = SentencePieceProcessor(model_proto=model)
        self.check_stride = check_stride
        byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(processor.is_byte, byte_ids)):
            raise ValueError("The model has no byte fallback.")
        ids = range(processor.get_piece_size())
        reserved_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        pieces = {
            processor.id_to_piece(i).replace(SPACE_SYMBOL, " "): (
                i,
                processor.get_score(i),
            )
            for i in ids
            if not any(check(i) for check in reserved_checks)
        }
        self.rules = MergeRules(pieces, byte_ids)
        surfaces = {i: piece.encode() for piece, (i, _) in pieces.items()}
        self.spaced = np.array([surfaces.get(i, b"").startswith(b" ") for i in ids])
        # Indexed by a pair of adjacent bytes. Never split before a UTF-8 continuation byte.
        self.may_cut = np.ones((256, 256), bool)
        self.may_cut[:, 0x80:0xC0] = False
        for pair in {
            pair for surface in surfaces.values() for pair in pairwise(surface)
        }:
            self.may_cut[pair] = False
        surfaces |= {i: bytes([byte]) for byte, i in enumerate(byte_ids)}
        surfaces[processor.unk_id()] = processor.decode([processor.unk_id()]).encode()
        self.surfaces = pa.array([surfaces.get(i, b"") for i in ids], pa.large_binary())
        self._known = pa.array([], pa.large_string())
        self._known_ids = pa.array([], TOKEN_IDS_TYPE)

    def encode(self, texts: pa.Array, with_ends: bool) -> pa.Array:
        """Encode texts to token ids, adding BOS and EOS if `with_ends`. Nulls count as empty."""
        segments, segment_offsets = self._segments(texts)
        encoded_segments = self._merged(segments.dictionary)
        ids, id_offsets = arrays.flatten_lists(encoded_segments.take(segments.indices))
        offsets = id_offsets[segment_offsets]
        if with_ends:
            bos_eos_ids = np.tile(
                [self.library.bos_id(), self.library.eos_id()], len(texts)
            )
            ids = np.insert(ids, np.repeat(offsets, 2)[1:-1], bos_eos_ids)
            offsets = offsets + 2 * np.arange(len(offsets))
        encoded = arrays.to_list_array(ids, offsets)
        for row in range(0, len(texts), self.check_stride):
            text = texts[row].as_py() or ""
            expected = self.library.encode(text, add_bos=with_ends, add_eos=with_ends)
            _check_library_parity(
                ids[offsets[row] : offsets[row + 1]].tolist() == expected
            )
        return encoded

    def decode(self, encoded: pa.Array) -> pa.Array:
        """Decode each list of token ids to text, replacing each invalid UTF-8 byte with U+FFFD."""
        ids, offsets = arrays.flatten_lists(encoded)
        data, piece_offsets = arrays.flatten_bytes(self.surfaces.take(ids))
        starts = piece_offsets[offsets[:-1]]
        stops = piece_offsets[offsets[1:]]
        non_empty = starts < stops
        first_visible = np.searchsorted(piece_offsets, starts[non_empty], "right") - 1
        starts[non_empty] += self.spaced[ids[first_visible]]
        texts = [
            _decode_utf8(data[start:stop].tobytes())
            for start, stop in zip(starts, stops)
        ]
        for row in range(0, len(texts), self.check_stride):
            if len(row_ids := ids[offsets[row] : offsets[row + 1]]):
                _check_library_parity(
                    texts[row] == self.library.decode(row_ids.tolist())
                )
        return pa.array(texts, pa.string())

    def _segments(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split texts into dictionary-encoded segments and return them with per-text offsets."""
        data, offsets = arrays.flatten_bytes(
            pc.replace_substring(texts, SPACE_SYMBOL, " ")
        )
        non_empty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][non_empty], ord(" "))
        offsets = offsets + arrays.sizes_to_offsets(non_empty)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self.may_cut.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = arrays.to_binary_array(data, boundaries).view(pa.large_string())
        return segments.dictionary_encode(), np.searchsorted(boundaries, offsets)

    def _merged(self, segments: pa.Array) -> pa.Array:
        """Return token ids for distinct `segments`, encoding and caching any cache misses."""
        if self._known.nbytes + self._known_ids.nbytes > CACHE_BYTES:
            half = len(self._known) // 2
            self._known, self._known_ids = self._known[:half], self._known_ids[:half]
        # Build the hash table on the small input and probe it with the large cache to reduce hashing.
        input_indices = pc.index_in(self._known, segments).fill_null(-1).to_numpy()
        cache_indices = np.full(len(segments), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        if len(uncached := segments.filter(cache_indices < 0)):
            new_ids = self.rules.encode(uncached)
            _check_library_parity(new_ids.equals(self._by_library(uncached)))
            cache_indices[cache_indices < 0] = len(self._known) + np.arange(
                len(uncached)
            )
            self._known = pa.concat_arrays([self._known, uncached])
            self._known_ids = pa.concat_arrays([self._known_ids, new_ids])
        return self._known_ids.take(cache_indices)

    def _by_library(self, segments: pa.Array) -> pa.Array:
        """Encode with sentencepiece, using an out-of-vocabulary prefix to absorb its leading space."""
        prefixed = [
            SENTINEL_CHAR + segment
            for segment in segments.to_numpy(zero_copy_only=False)
        ]
        encoded = pa.array(self.library.encode(prefixed, num_threads=1), TOKEN_IDS_TYPE)
        return pc.list_slice(encoded, len(self.library.encode(SENTINEL_CHAR)))


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return UNDECODABLE_BYTE.sub("\ufffd", data.decode(errors="surrogateescape"))


def _check_library_parity(matches: bool) -> None:
    if not matches:
        raise ValueError(
            "The sentencepiece library gives another result: the model must be of the merge type, "
            "without normalisation rules or user-defined symbols."
        )
