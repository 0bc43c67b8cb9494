"""Vectorized extraction of words, characters and n-grams from a batch of texts."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

from clicktide.llm.arrays import expand_ranges, counts_to_offsets, mix_bits

WHITESPACE = b" \t\n\v\f\r"

# An odd multiplier with well-distributed bits: 2**64 divided by the golden ratio.
_ROLLING_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
# The XXH64 primes, and the input length at which XXH64 switches to processing stripes.
_XXH64_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)
_STRIPE_BYTES = 32
# Below this word count, hashing one word at a time is faster than vectorizing.
_VECTORIZE_THRESHOLD = 200


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> (64 - bits)


def _xxh64_short(data: bytes, starts: np.ndarray, length: int) -> np.ndarray:
    """Compute XXH64 of the ``length`` bytes at each offset in ``starts``. ``length`` must be less than one stripe."""
    prime1, prime2, prime3, prime4, prime5 = _XXH64_PRIMES
    lanes = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = np.full(len(starts), prime5 + length, np.uint64)
    for offset in range(0, length - 7, 8):
        hashes = (
            _rotate_left(
                hashes ^ _rotate_left(lanes[starts + offset] * prime2, 31) * prime1, 27
            )
            * prime1
            + prime4
        )
    tail = lanes[starts + length // 8 * 8]
    if length & 4:
        hashes = (
            _rotate_left(hashes ^ (tail & 0xFFFFFFFF) * prime1, 23) * prime2 + prime3
        )
        tail = tail >> 32
    for byte_idx in range(length % 4):
        hashes = (
            _rotate_left(hashes ^ (tail >> 8 * byte_idx & 0xFF) * prime5, 11) * prime1
        )
    hashes = (hashes ^ hashes >> 33) * prime2
    hashes = (hashes ^ hashes >> 29) * prime3
    return hashes ^ hashes >> 32


class Words:
    """Splits texts into words: maximal runs of bytes between ASCII ``separators``, which must include the newline.

    ``data`` holds the concatenated texts, each beginning at its ``text_starts`` offset and followed by a newline.
    Nulls are treated as empty. Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` has ``counts[t]`` words,
    beginning at word ``bounds[t]``. ``fold_case`` lowercases ASCII letters only.
    """

    def __init__(
        self, texts: pa.Array, separators: bytes = WHITESPACE, fold_case: bool = False
    ):
        encoded = texts.cast(pa.binary()).fill_null(b"").to_numpy(zero_copy_only=False)
        joined = b"\n".join([*encoded, b""])
        self.data = joined.lower() if fold_case else joined
        self.text_starts = counts_to_offsets([len(text) + 1 for text in encoded])
        is_word_byte = bytes(byte not in separators for byte in range(256))
        self._inside = np.frombuffer(self.data.translate(is_word_byte), bool)
        boundaries = np.flatnonzero(np.diff(self._inside, prepend=False))
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def numbered(self) -> tuple[np.ndarray, pa.BinaryArray]:
        """Dictionary-encode the words, returning each word's index and the dictionary of distinct words."""
        offsets = counts_to_offsets(self.ends - self.starts).astype(np.int32)
        word_bytes = np.frombuffer(self.data, np.uint8)[self._inside]
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(word_bytes)]
        encoded = pc.dictionary_encode(
            pa.Array.from_buffers(pa.binary(), len(self.starts), buffers)
        )
        return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary

    def hashed(self) -> np.ndarray:
        """Return each word's XXH64 hash. Hashing is vectorized by word length, except for very long words."""
        lengths = np.minimum(self.ends - self.starts, _STRIPE_BYTES).astype(np.uint8)
        order = np.argsort(lengths, kind="stable")
        counts = np.bincount(lengths)
        hashes = np.empty(len(lengths), np.uint64)
        offsets = counts_to_offsets(counts)
        padded = self.data + bytes(8)
        for length in np.flatnonzero(counts).tolist():
            indices = order[offsets[length] : offsets[length + 1]]
            if length < _STRIPE_BYTES and len(indices) >= _VECTORIZE_THRESHOLD:
                hashes[indices] = _xxh64_short(padded, self.starts[indices], length)
            else:
                spans = zip(self.starts[indices].tolist(), self.ends[indices].tolist())
                hashes[indices] = np.array(
                    [xxh64_intdigest(padded[start:end]) for start, end in spans],
                    np.uint64,
                )
        return hashes

    def spaced(self) -> tuple[bytes, np.ndarray]:
        """Return the words concatenated with one space after each, and their offsets in the result."""
        mask = self._inside.copy()
        mask[self.ends] = True
        word_bytes = np.frombuffer(self.data, np.uint8)[mask]
        offsets = counts_to_offsets(self.ends - self.starts + 1)
        word_bytes[offsets[1:] - 1] = ord(" ")
        return word_bytes.tobytes(), offsets


def to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated uint32 code points of all texts and the code point count per text."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    return code_points, np.fromiter(map(len, texts), np.int64, len(texts))


def hash_ngrams(
    values: np.ndarray, counts: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each sequence's n-grams, with the dtype of ``values``, and the n-gram count per sequence."""
    multiplier = np.array(_ROLLING_HASH_MULTIPLIER, np.uint64).astype(values.dtype)
    hashes = values + multiplier
    for step in range(1, n):
        hashes *= multiplier
        hashes[:-step] += values[step:]
    ngram_counts = np.maximum(counts - n + 1, 0)
    incomplete_idx = expand_ranges(
        counts_to_offsets(counts)[:-1] + ngram_counts, counts - ngram_counts
    )
    return mix_bits(np.delete(hashes, incomplete_idx)), ngram_counts
