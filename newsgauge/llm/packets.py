"""Shuffle large numbers of small records as packed columnar batches instead of individual rows."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from newsgauge.llm import texts as arrays

ColumnArrays = dict[str, np.ndarray]

# Maximum packets per sender, so packets stay large regardless of the number of destinations.
FAN_OUT = 1024


@dataclass(frozen=True)
class BatchedShuffle:
    """Shuffles records with the numeric ``fields`` into one group per destination ``address``.

    Addresses must be uniformly distributed modulo any number, and ``addresses`` is their
    approximate count. If it exceeds ``fan_out``, the shuffle runs in multiple hops, each
    partitioning the records by one more base-``fan_out`` digit of the address.
    """

    fields: Mapping[str, type]
    address: Callable[[ColumnArrays], np.ndarray]
    addresses: int
    fan_out: int = FAN_OUT

    @property
    def schema(self) -> str:
        """The DDL schema of a packet row."""
        return ", ".join(["station long", *(f"{name} binary" for name in self.fields)])

    def pack(
        self, records: ColumnArrays, sender_id: int, hop: int = 1
    ) -> pa.RecordBatch:
        """Build one packet per next-hop shuffle key, preserving record order within each packet."""
        shuffle_keys = self.address(records)
        modulus = self.fan_out**hop
        if modulus < self.addresses:
            shuffle_keys = shuffle_keys % modulus + modulus * (
                sender_id % math.ceil(self.addresses / modulus)
            )
        encoded_keys = pa.array(shuffle_keys, pa.int64()).dictionary_encode()
        codes = encoded_keys.indices.to_numpy().astype(
            np.min_scalar_type(len(encoded_keys.dictionary))
        )
        order = np.argsort(codes, kind="stable")
        offsets = arrays.sizes_to_offsets(np.bincount(codes))
        columns = (
            np.asarray(records[name], dtype)[order]
            for name, dtype in self.fields.items()
        )
        packed = (
            arrays.from_bytes(column, column.itemsize * offsets, pa.binary())
            for column in columns
        )
        return pa.record_batch(
            [encoded_keys.dictionary, *packed], names=["station", *self.fields]
        )

    def unpack(self, packets: pa.Table) -> ColumnArrays:
        """Unpack packets into one NumPy array per field."""
        columns = {
            name: packets[name].combine_chunks().cast(pa.binary())
            for name in self.fields
        }
        return {
            name: arrays.raw_bytes(columns[name])[0].view(self.fields[name])
            for name in columns
        }

    def deliver(self, packets: DataFrame) -> GroupedData:
        """Group the rows produced by ``pack`` by destination address."""
        hop = 1
        while self.fan_out**hop < self.addresses:
            packets = packets.groupBy("station").applyInArrow(
                self._relay(hop), self.schema
            )
            hop += 1
        return packets.groupBy("station")

    def _relay(self, hop: int) -> Callable[[pa.Table], pa.Table]:
        def repack(packets: pa.Table) -> pa.Table:
            sender_id = packets["station"][0].as_py() // self.fan_out**hop
            return pa.table(self.pack(self.unpack(packets), sender_id, hop + 1))

        return repack
