"""Writer and random-access reader for bit-packed token shards.

All integers are little-endian. A shard file contains, in order:

- blocks of ``width``-bit token ids, least significant bit first, each block padded to a multiple
  of 64 ids;
- an index of 64-bit integers: the byte bounds of the blocks, their token bounds, the token bounds
  of the documents, and the document ids in ascending order;
- a trailer: the block and document counts (64 bits each), the width (32 bits), and ``PKT1``.
"""

import struct
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import BinaryIO

import numpy as np
import pyarrow as pa

from policymart.llm.support.arrays import lengths_to_bounds, run_bounds

BLOCK_TOKENS = 2**19

_MAGIC = b"PKT1"
_TRAILER = "<qqi4s"
_TRAILER_BYTES = struct.calcsize(_TRAILER)

# A group of this many ids fills a whole number of 64-bit words at any bit width.
_GROUP = 64


def required_bit_width(vocabulary_size: int) -> int:
    """Return the minimum number of bits needed to represent every token id in a vocabulary."""
    return max(1, (vocabulary_size - 1).bit_length())


def pack_bits(ids: np.ndarray, width: int) -> bytes:
    """Pack token ids into ``width`` bits each, vectorized across groups."""
    if int(ids.max(initial=0)) >> width:
        raise ValueError(f"id {ids.max()} does not fit in {width} bits")
    groups = np.pad(ids, (0, -len(ids) % _GROUP)).reshape(-1, _GROUP)
    words = np.zeros((width, len(groups)), "<u8")
    for pos, values in enumerate(groups.T.astype(np.uint64, order="C")):
        word, shift = divmod(pos * width, 64)
        words[word] |= values << shift
        if shift + width > 64:
            words[word + 1] |= values >> (64 - shift)
    return words.T.tobytes()


def unpack_bits(packed: bytes, width: int) -> np.ndarray:
    """Unpack complete groups of token ids produced by ``pack_bits``, including padding."""
    words = np.frombuffer(packed, "<u8").reshape(-1, width).T.copy()
    ids = np.empty((_GROUP, words.shape[1]), "<u4")
    for pos in range(_GROUP):
        word, shift = divmod(pos * width, 64)
        values = words[word] >> shift
        if shift + width > 64:
            values |= words[word + 1] << (64 - shift)
        ids[pos] = values & (2**width - 1)
    return ids.T.ravel()


def write_shard(
    file: BinaryIO,
    width: int,
    batches: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]],
) -> np.ndarray:
    """Write batches of (document ids, token ids, bounds) and return document ids and lengths."""
    block_bytes = []
    block_tokens = []
    documents = [np.empty((2, 0), np.int64)]
    for doc_ids, ids, bounds in batches:
        documents.append(np.stack([doc_ids, np.diff(bounds)]))
        for start in range(0, len(ids), BLOCK_TOKENS):
            block = ids[start : start + BLOCK_TOKENS]
            block_bytes.append(file.write(pack_bits(block, width)))
            block_tokens.append(len(block))
    doc_ids, lengths = doc_metadata = np.concatenate(documents, axis=1)
    index = [
        lengths_to_bounds(block_bytes),
        lengths_to_bounds(block_tokens),
        lengths_to_bounds(lengths),
        doc_ids,
    ]
    file.write(np.concatenate(index).astype("<i8").tobytes())
    file.write(struct.pack(_TRAILER, len(block_tokens), len(doc_ids), width, _MAGIC))
    return doc_metadata


class Shard:
    """A random-access reader for an open shard file. Reads only the requested byte ranges."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        index_end = file.size() - _TRAILER_BYTES
        trailer = file.read_at(_TRAILER_BYTES, max(index_end, 0))
        if index_end < 0 or not trailer.endswith(_MAGIC):
            raise ValueError("not a complete token file")
        num_blocks, num_docs, self.width, _ = struct.unpack(_TRAILER, trailer)
        *splits, size = np.cumsum(
            [num_blocks + 1, num_blocks + 1, num_docs + 1, num_docs]
        )
        index = np.frombuffer(file.read_at(8 * size, index_end - 8 * size), "<i8")
        self._block_bytes, self._block_tokens, self.bounds, self.doc_ids = np.split(
            index, splits
        )

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Read the token ids at positions ``start:end`` of this shard."""
        if not 0 <= start <= end <= self.bounds[-1]:
            raise IndexError(f"{start}:{end} is not within {self.bounds[-1]} tokens")
        parts = [np.empty(0, "<u4")]
        while start < end:
            block = np.searchsorted(self._block_tokens, start, "right") - 1
            count = min(end, self._block_tokens[block + 1]) - start
            group, offset_in_group = divmod(start - self._block_tokens[block], _GROUP)
            num_groups = -(-(offset_in_group + count) // _GROUP)
            group_bytes = 8 * self.width
            byte_offset = self._block_bytes[block] + group * group_bytes
            ids = unpack_bits(
                self._file.read_at(num_groups * group_bytes, byte_offset), self.width
            )
            parts.append(ids[offset_in_group : offset_in_group + count])
            start += count
        return np.concatenate(parts)

    def document(self, doc_id: int) -> np.ndarray:
        """Read a document's token ids. If ``doc_id`` is duplicated, use the first match."""
        row = np.searchsorted(self.doc_ids, doc_id)
        if doc_id not in self.doc_ids[row : row + 1]:
            raise KeyError(doc_id)
        return self.tokens(self.bounds[row], self.bounds[row + 1])

    def runs(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield all documents in roughly block-sized batches of (document ids, token ids, bounds).

        Bounds are token offsets from the start of the shard.
        """
        for start, end in pairwise(run_bounds(self.bounds[1:] // BLOCK_TOKENS)):
            bounds = self.bounds[start : end + 1]
            yield self.doc_ids[start:end], self.tokens(bounds[0], bounds[-1]), bounds
