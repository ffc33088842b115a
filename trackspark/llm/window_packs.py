"""Word windows as NumPy records, serialized into compressed packs for Spark shuffles.

A corpus has as many windows as words. One row per window would make the shuffle several times
larger than the text, so all windows that one batch sends to one group are packed into a single row.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from itertools import count

import numpy as np
import pyarrow as pa

from trackspark.llm.words import hash_pairs

WINDOW_DTYPE = np.dtype(
    [
        # These two fields form a 96-bit hash of the window's words.
        ("name", "<u8"),
        ("check", "<u4"),
        # Document id, text variant (when several rows share the id), and offset of the first word.
        ("doc_id", "<i8"),
        ("variant", "<u4"),
        ("start", "<u4"),
        # Whether the window is a known duplicate, and whether it is known under a lower doc_id.
        ("repeated", "?"),
        ("later", "?"),
        # Whether a repeat may start here, because the preceding word differs between occurrences.
        ("opening", "?"),
        ("before", "<u4"),
    ]
)
PACK_SCHEMA = "by_document BOOLEAN, address BIGINT, windows BIGINT, pack BINARY"
FAN_OUT = 1024


@dataclass(frozen=True)
class WindowPartitioner:
    """Partition windows into ``groups`` groups by window hash (``name``) or by document.

    Packs would become tiny if one batch wrote to more than ``fan_out`` groups. Above that limit,
    windows are shuffled in multiple hops: first to a group within an address range, then closer to
    the target. Each hop leaves a copy on disk, so the hashes are then processed one shard per pass.
    """

    groups: int
    fan_out: int = FAN_OUT
    share: int = 0
    shares: int = 1

    @property
    def spans(self) -> list[int]:
        """The width of the target address range after each hop; the last is 1."""
        hops = next(hops for hops in count(1) if self.fan_out**hops >= self.groups)
        return [
            math.ceil(self.groups ** (1 / hops)) ** remaining
            for remaining in reversed(range(hops))
        ]

    def sweeps(self) -> list[WindowPartitioner]:
        num_shards = 2 * len(self.spans) - 1
        return [
            replace(self, share=shard, shares=num_shards) for shard in range(num_shards)
        ]

    def share_of(self, windows: np.ndarray) -> np.ndarray:
        """Return the windows in this pass's hash shard."""
        if self.shares == 1:
            return windows
        return windows.compress(windows["name"] % np.uint64(self.shares) == self.share)

    def pack(self, windows: np.ndarray, by_document: bool, hop: int = 0) -> pa.Table:
        """Serialize windows into ``PACK_SCHEMA`` rows. Addresses are independent of input order."""
        partition_keys = (
            windows["doc_id"].astype(np.uint64) if by_document else windows["name"]
        )
        group_ids = (
            hash_pairs(partition_keys, np.uint64(0)) >> np.uint64(16)
        ) % np.uint64(self.groups)
        span = np.uint64(self.spans[hop])
        if span > 1:
            group_ids += (
                np.bitwise_xor.reduce(windows["name"]) % span - group_ids % span
            )
        order = np.argsort(
            group_ids.astype(np.min_scalar_type(2 * self.groups)), kind="stable"
        )
        addresses, counts = np.unique(group_ids, return_counts=True)
        partitions = np.split(windows.take(order), np.cumsum(counts))[:-1]
        codec = pa.Codec("zstd")
        # Transpose into byte planes to aid compression: most bytes vary little between windows.
        planes = (
            partition.view(np.uint8).reshape(-1, WINDOW_DTYPE.itemsize).T.copy()
            for partition in partitions
        )
        packs = [codec.compress(plane.data.cast("B"), asbytes=True) for plane in planes]
        return pa.table(
            {
                "by_document": np.full(len(packs), by_document),
                "address": addresses.astype(np.int64),
                "windows": counts,
                "pack": pa.array(packs, pa.binary()),
            }
        )


def unpack_windows(packs: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Deserialize ``PACK_SCHEMA`` rows into a single array of windows."""
    codec = pa.Codec("zstd")
    counts = packs["windows"].to_pylist()
    rows = np.empty((sum(counts), WINDOW_DTYPE.itemsize), np.uint8)
    offset = 0
    for size, pack in zip(counts, packs["pack"]):
        planes = codec.decompress(pack.as_buffer(), size * WINDOW_DTYPE.itemsize)
        rows[offset : offset + size] = (
            np.frombuffer(planes, np.uint8).reshape(-1, size).T
        )
        offset += size
    return rows.view(WINDOW_DTYPE).ravel()
