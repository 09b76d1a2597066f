"""Batched shuffle of small per-word records, with thousands of records per Spark row.

With one row per record, the shuffle would be many times the size of the text. Instead, tasks
partition the records into buckets of bounded size and emit one compressed block per bucket,
stored in the ``parcel`` column.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame

from policymart.llm.support.arrays import run_bounds, iter_slabs

_PARCEL_SCHEMA = "address long, parcel binary"


@dataclass(frozen=True)
class Exchange:
    """Shuffles NumPy records of dtype ``record`` by their ``bucket`` field.

    Each task writes to at most ``fan_out`` addresses, which keeps blocks large regardless of the
    bucket count. If there are more buckets than that, the shuffle runs in several stages, each of
    which narrows the bucket range. The number of stages does not affect the result.
    """

    record: np.dtype
    buckets: int
    fan_out: int = 1024

    def send(
        self, docs: DataFrame, to_records: Callable[[pa.RecordBatch], np.ndarray]
    ) -> DataFrame:
        """Apply ``to_records`` to each batch of documents and pack the records into blocks."""

        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in iter_slabs(batches):
                yield self._pack(
                    to_records(batch), TaskContext.get().partitionId(), self._spans()[0]
                )

        return self._deliver(docs.mapInArrow(pack_batches, _PARCEL_SCHEMA))

    def forward(
        self, blocks: DataFrame, transform: Callable[[np.ndarray], np.ndarray]
    ) -> DataFrame:
        """Apply ``transform`` to each complete bucket and pack the resulting records into blocks."""
        return self._deliver(self._relay(blocks, self._spans()[0], transform))

    def receive(
        self, blocks: DataFrame, to_rows: Callable[[np.ndarray], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``to_rows`` to each complete bucket and return the resulting rows."""
        return blocks.groupBy("address").applyInArrow(
            lambda group: to_rows(self._unpack(group)), schema
        )

    def _spans(self) -> list[int]:
        """Return the number of buckets that share an address after each shuffle stage."""
        spans = [1]
        while spans[0] * self.fan_out < self.buckets:
            spans.insert(0, spans[0] * self.fan_out)
        return spans

    def _deliver(self, blocks: DataFrame) -> DataFrame:
        for span in self._spans()[1:]:
            blocks = self._relay(blocks, span, lambda records: records)
        return blocks

    def _relay(self, blocks: DataFrame, span: int, transform: Callable) -> DataFrame:
        def repack(key, group):
            records = transform(self._unpack(group))
            return pa.table(self._pack(records, key[0].as_py(), span))

        return blocks.groupBy("address").applyInArrow(repack, _PARCEL_SCHEMA)

    def _pack(self, records: np.ndarray, source_id: int, span: int) -> pa.RecordBatch:
        """Compress records per address as delta-encoded byte planes, which are mostly zero."""
        addresses = records["bucket"] // span * span + source_id % span
        order = np.argsort(addresses // span % self.fan_out, kind="stable")
        rows = records.view(np.uint8).reshape(-1, self.record.itemsize)
        bounds = run_bounds(addresses[order])
        compressor = zstandard.ZstdCompressor(1)
        blocks = [
            compressor.compress(
                np.diff(
                    rows.take(order[start:end], 0), axis=0, prepend=np.uint8(0)
                ).T.tobytes()
            )
            for start, end in pairwise(bounds)
        ]
        return pa.record_batch(
            {
                "address": addresses[order[bounds[:-1]]].astype(np.int64),
                "parcel": pa.array(blocks, pa.binary()),
            }
        )

    def _unpack(self, group: pa.Table) -> np.ndarray:
        decompressor = zstandard.ZstdDecompressor()
        rows = []
        for block in group["parcel"]:
            planes = np.frombuffer(decompressor.decompress(block.as_py()), np.uint8)
            rows.append(
                planes.reshape(self.record.itemsize, -1).cumsum(1, np.uint8).T.copy()
            )
        return np.concatenate(rows).view(self.record).ravel()
