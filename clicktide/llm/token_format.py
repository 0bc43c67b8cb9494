"""A compressed, random-access file format for token ids. This module does not depend on Spark.

Ids are split into fixed-size *chunks*. Each chunk is transposed into *planes*, which hold the same byte or bit of
every id, and each plane is compressed as one zstandard frame. Frequent tokens have small ids, so the high planes
compress much better than the raw ids. All numbers are little-endian, and a file consists of:

1. the planes of each chunk in order, least significant first;
2. the chunk index: the 64-bit offset of every plane, followed by the end offset of the last one;
3. the document index: one ``DOCUMENT_DTYPE`` record per document, in order;
4. the trailer, packed as ``TRAILER_FORMAT``.
"""

import math
import os
import struct
from dataclasses import astuple, dataclass
from typing import BinaryIO

import numpy as np
import zstandard

DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])
# Bits per id, bits per plane, ids per chunk, token count, document count and magic bytes.
TRAILER_FORMAT = "<BBIQQ8s"
MAGIC_BYTES = b"PLANES01"

_OFFSET_DTYPE = np.dtype("<u8")


@dataclass(frozen=True)
class TokenLayout:
    """Storage layout: ``id_bits`` bits per id, ``chunk_ids`` ids per chunk, and either byte or bit planes."""

    id_bits: int
    plane_bits: int = 8
    chunk_ids: int = 1 << 16

    def __post_init__(self):
        if (
            self.plane_bits not in (1, 8)
            or not 1 <= self.id_bits <= 32
            or self.chunk_ids < 1
        ):
            raise ValueError(
                "planes have 1 or 8 bits, ids 1 to 32 bits, and a chunk at least one id"
            )

    @property
    def shifts(self) -> range:
        """The position of each plane's least significant bit."""
        return range(0, self.id_bits, self.plane_bits)

    def to_planes(self, ids: np.ndarray) -> list[np.ndarray]:
        """Transpose a chunk of ids into planes."""
        planes = [(ids >> shift).astype(np.uint8) for shift in self.shifts]
        return (
            planes
            if self.plane_bits == 8
            else [np.packbits(plane & 1) for plane in planes]
        )

    def from_planes(self, planes: list[np.ndarray], count: int) -> np.ndarray:
        """Reconstruct a chunk of ``count`` ids from its planes."""
        ids = np.zeros(count, "<u4")
        for shift, plane in zip(self.shifts, planes, strict=True):
            ids |= (
                plane if self.plane_bits == 8 else np.unpackbits(plane, count=count)
            ).astype("<u4") << shift
        return ids


class TokenWriter:
    """Streams documents to ``sink``, buffering only the current partial chunk and the indexes."""

    def __init__(self, sink: BinaryIO, layout: TokenLayout, level: int = 1):
        self.n_tokens = self.n_documents = 0
        self._sink, self._layout = sink, layout
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._unwritten = np.empty(0, "<u4")
        self._offsets, self._documents = [0], []

    def _write_chunk(self, ids: np.ndarray) -> None:
        for plane in self._layout.to_planes(ids):
            frame = self._compressor.compress(plane)
            self._sink.write(frame)
            self._offsets.append(self._offsets[-1] + len(frame))

    def add(self, documents: np.ndarray, ids: np.ndarray) -> None:
        """Append ``DOCUMENT_DTYPE`` records and their concatenated token ids."""
        if int(ids.max(initial=0)) >> self._layout.id_bits:
            raise ValueError(
                f"the id {ids.max()} does not fit into {self._layout.id_bits} bits"
            )
        self._documents.append(documents.tobytes())
        self.n_documents += len(documents)
        self.n_tokens += len(ids)
        self._unwritten = np.concatenate([self._unwritten, ids])
        while len(self._unwritten) >= self._layout.chunk_ids:
            chunk, self._unwritten = np.split(self._unwritten, [self._layout.chunk_ids])
            self._write_chunk(chunk)

    def finish(self) -> None:
        """Flush any partial chunk, then write the indexes and the trailer."""
        if len(self._unwritten):
            self._write_chunk(self._unwritten)
        self._sink.write(
            np.array(self._offsets, _OFFSET_DTYPE).tobytes() + b"".join(self._documents)
        )
        self._sink.write(
            struct.pack(
                TRAILER_FORMAT,
                *astuple(self._layout),
                self.n_tokens,
                self.n_documents,
                MAGIC_BYTES,
            )
        )


class TokenReader:
    """Reads any range of token ids from a seekable ``source``, decompressing only the chunks it needs."""

    def __init__(self, source: BinaryIO):
        self._source = source
        trailer_start = max(
            0, source.seek(0, os.SEEK_END) - struct.calcsize(TRAILER_FORMAT)
        )
        trailer = self._read(trailer_start, struct.calcsize(TRAILER_FORMAT))
        if not (trailer_start and trailer.endswith(MAGIC_BYTES)):
            raise ValueError("this is not a complete token file")
        *layout_fields, self.n_tokens, n_documents, _ = struct.unpack(
            TRAILER_FORMAT, trailer
        )
        self.layout = TokenLayout(*layout_fields)
        n_offsets = (
            math.ceil(self.n_tokens / self.layout.chunk_ids) * len(self.layout.shifts)
            + 1
        )
        index_bytes = (
            n_offsets * _OFFSET_DTYPE.itemsize + n_documents * DOCUMENT_DTYPE.itemsize
        )
        indexes = self._read(trailer_start - index_bytes, index_bytes)
        self._offsets = np.frombuffer(indexes, _OFFSET_DTYPE, n_offsets).tolist()
        self.documents = np.frombuffer(
            indexes[n_offsets * _OFFSET_DTYPE.itemsize :], DOCUMENT_DTYPE
        )

    def _read(self, offset: int, size: int) -> bytes:
        self._source.seek(offset)
        return self._source.read(size)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)`` as uint32, using a single read."""
        if not 0 <= start <= stop <= self.n_tokens:
            raise IndexError(
                f"the file has {self.n_tokens} ids, not those from {start} to {stop}"
            )
        chunk_size = self.layout.chunk_ids
        n_planes = len(self.layout.shifts)
        start_chunk = start // chunk_size
        stop_chunk = math.ceil(stop / chunk_size)
        offsets = self._offsets[start_chunk * n_planes : stop_chunk * n_planes + 1]
        frames = self._read(offsets[0], offsets[-1] - offsets[0])
        decompressor = zstandard.ZstdDecompressor()
        planes = [
            np.frombuffer(
                decompressor.decompress(
                    frames[frame_start - offsets[0] : frame_end - offsets[0]]
                ),
                np.uint8,
            )
            for frame_start, frame_end in zip(offsets, offsets[1:])
        ]
        chunks = [
            self.layout.from_planes(
                planes[plane_idx : plane_idx + n_planes],
                min(chunk_size, self.n_tokens - chunk_idx * chunk_size),
            )
            for chunk_idx, plane_idx in enumerate(
                range(0, len(planes), n_planes), start_chunk
            )
        ]
        return np.concatenate([np.empty(0, "<u4"), *chunks])[
            start - start_chunk * chunk_size : stop - start_chunk * chunk_size
        ]
