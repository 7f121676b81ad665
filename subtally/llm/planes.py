"""File format for token ids: fixed-size chunks, each stored as compressed byte or bit planes.

A plane holds one byte, or one bit, of every id in its chunk. The high-order planes are constant or
nearly so, and compress far better separately than interleaved. A file consists of

* the chunks, each a sequence of checksummed zstandard frames, one per plane, lowest plane first;
* the chunk index: the start offset of each frame and the end offset of the last, as 64-bit integers;
* the trailer: the number of ids, the ids per chunk, the planes per chunk and ``MAGIC``.

All integers are little-endian. Only the last chunk may be partial.
"""

import struct

import numpy as np
import pyarrow as pa
import zstandard

MAGIC = b"IDPLANE1"
TRAILER_FORMAT = "<QII8s"
ID_BYTES = 4
PLANE_COUNTS = {"byte": ID_BYTES, "bit": 8 * ID_BYTES}


def to_planes(ids: bytes, planes: int) -> list[bytes]:
    """Transpose unsigned 32-bit ids into their 4 byte planes or their 32 bit planes."""
    byte_planes = np.frombuffer(ids, np.uint8).reshape(-1, ID_BYTES).T.copy()
    if planes == ID_BYTES:
        return [plane.tobytes() for plane in byte_planes]
    return [
        np.packbits(plane >> bit & 1).tobytes()
        for plane in byte_planes
        for bit in range(8)
    ]


def from_planes(planes: list[bytes], count: int) -> bytes:
    """Reconstruct ``count`` ids from their planes. This is the inverse of ``to_planes``."""
    ids = np.zeros(count, "<u4")
    bit_width = 8 * ID_BYTES // len(planes)
    for plane_index, plane in enumerate(planes):
        values = np.frombuffer(plane, np.uint8)
        values = np.unpackbits(values, count=count) if bit_width == 1 else values
        ids |= values.astype("<u4") << bit_width * plane_index
    return ids.tobytes()


class PlaneWriter:
    """Appends ids to a new file, buffering at most one chunk."""

    def __init__(self, sink: pa.NativeFile, chunk_ids: int, planes: int):
        self.count = 0
        self._sink = sink
        self._chunk_ids = chunk_ids
        self._planes = planes
        self._compressor = zstandard.ZstdCompressor(write_checksum=True)
        self._waiting = bytearray()
        self._index = [0]

    def append(self, ids: bytes) -> None:
        self.count += len(ids) // ID_BYTES
        self._waiting += ids
        while len(self._waiting) >= self._chunk_ids * ID_BYTES:
            self._write_chunk()

    def finish(self) -> None:
        if self._waiting:
            self._write_chunk()
        self._sink.write(np.array(self._index, "<u8").tobytes())
        self._sink.write(
            struct.pack(
                TRAILER_FORMAT, self.count, self._chunk_ids, self._planes, MAGIC
            )
        )

    def _write_chunk(self) -> None:
        chunk_bytes = self._chunk_ids * ID_BYTES
        for plane in to_planes(self._waiting[:chunk_bytes], self._planes):
            self._index.append(
                self._index[-1] + self._sink.write(self._compressor.compress(plane))
            )
        del self._waiting[:chunk_bytes]


class PlaneReader:
    """Reads any range of ids from a file, decompressing only the chunks that contain it."""

    def __init__(self, source: pa.NativeFile):
        index_end = source.size() - struct.calcsize(TRAILER_FORMAT)
        trailer = source.read_at(struct.calcsize(TRAILER_FORMAT), max(index_end, 0))
        if index_end < 0 or not trailer.endswith(MAGIC):
            raise ValueError("this is not a complete file of token ids")
        self.count, self._chunk_ids, self._planes, _ = struct.unpack(
            TRAILER_FORMAT, trailer
        )
        index_size = 8 * (len(range(0, self.count, self._chunk_ids)) * self._planes + 1)
        self._index = np.frombuffer(
            source.read_at(index_size, index_end - index_size), "<i8"
        )
        self._source = source
        self._decompressor = zstandard.ZstdDecompressor()
        self._latest = (None, b"")

    def read(self, offset: int, count: int) -> bytes:
        end = offset + count
        if not 0 <= offset <= end <= self.count:
            raise IndexError(
                f"ids {offset} to {end} are not among the file's {self.count}"
            )
        chunk_starts = range(offset - offset % self._chunk_ids, end, self._chunk_ids)
        return b"".join(
            self._chunk(start)[
                max(offset - start, 0) * ID_BYTES : (end - start) * ID_BYTES
            ]
            for start in chunk_starts
        )

    def _chunk(self, start: int) -> bytes:
        if self._latest[0] != start:
            offsets = self._index[start // self._chunk_ids * self._planes :][
                : self._planes + 1
            ]
            frames = self._source.read_at(offsets[-1] - offsets[0], offsets[0])
            offsets = offsets - offsets[0]
            planes = [
                self._decompressor.decompress(frames[a:b])
                for a, b in zip(offsets, offsets[1:])
            ]
            self._latest = (
                start,
                from_planes(planes, min(self._chunk_ids, self.count - start)),
            )
        return self._latest[1]
