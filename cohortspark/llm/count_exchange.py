"""Aggregate key counts across senders and return to each sender the corpus-wide totals for its keys.

Keys are uniformly distributed 64-bit hashes, shuffled as sorted, compressed arrays at a few bytes per key. Each
sender range-partitions its keys across `fan_out` nodes. A node sums the counts from about `fan_out` senders and
either has the final totals or forwards partial sums to the next level, as in a butterfly network. Totals return
along the same paths. A node therefore holds about as much data as a sender regardless of corpus size, and
receives even the hottest key only once per sender.
"""

import math
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

MAX_FAN_OUT = 256
REQUEST_SCHEMA = "node long, topic long, sender long, keys binary, counts binary"
REPLY_SCHEMA = "node long, topic long, sender long, totals binary, counted_keys long"

_REQUEST_ARROW_SCHEMA = pa.schema(
    dict(node="int64", topic="int64", sender="int64", keys="binary", counts="binary")
)


def compress_integers(values: np.ndarray) -> bytes:
    """Compress unsigned 64-bit integers, splitting them into byte planes so small values compress well."""
    width = max(1, -(-int(values.max(initial=0)).bit_length() // 8))
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T
    return bytes([width]) + zstandard.compress(planes.tobytes(), 1)


def unpack(packed: bytes) -> np.ndarray:
    """Decompress the output of `compress_integers` into unsigned 64-bit integers."""
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    value_bytes = np.zeros((planes.shape[1], 8), np.uint8)
    for byte_idx, plane in enumerate(planes):
        value_bytes[:, byte_idx] = plane
    return value_bytes.view("<u8").ravel()


@dataclass(frozen=True)
class CountExchange:
    """Exchange topology. Sender IDs are non-negative and uniformly distributed; each `topic` is counted separately."""

    fan_out: int
    levels: int

    @classmethod
    def among(cls, num_senders: int, max_fan_out: int = MAX_FAN_OUT) -> Self:
        """Create the topology with the fewest levels that supports `num_senders`."""
        levels = max(1, math.ceil(math.log(max(num_senders, 1), max_fan_out)))
        return cls(max(1, math.ceil(num_senders ** (1 / levels))), levels)

    def requests(
        self,
        sender: int,
        topic: int,
        keys: np.ndarray,
        counts: np.ndarray,
        level: int = 0,
    ) -> pa.Table:
        """Encode one sender's keys and counts as `REQUEST_SCHEMA` rows. Keys must be sorted in ascending order."""
        num_ranges = self.fan_out ** (level + 1)
        group = sender // num_ranges % self.fan_out ** (self.levels - level - 1)
        key_range = (((keys >> 32) * num_ranges) >> 32).astype(np.int64)
        rows = [
            {
                "node": group * num_ranges + int(key_range[start]),
                "topic": topic,
                "sender": sender,
                "keys": compress_integers(
                    np.diff(keys[start:stop], prepend=np.uint64(0))
                ),
                "counts": compress_integers(counts[start:stop]),
            }
            for start, stop in pairwise(
                [*np.flatnonzero(np.diff(key_range, prepend=-1)), len(keys)]
            )
        ]
        return pa.Table.from_pylist(rows, _REQUEST_ARROW_SCHEMA)

    def answer(self, requests: DataFrame, level: int = 0) -> DataFrame:
        """Return `REPLY_SCHEMA` rows whose `node` is the requesting sender. Decode them with `decode_totals`.

        Within a topic, `counted_keys` sums to the number of distinct keys with a non-zero total.
        """
        grouped_requests = requests.groupBy("node", "topic")
        if level == self.levels - 1:
            return grouped_requests.applyInArrow(_reply_with_sums, REPLY_SCHEMA)

        def forward_requests(received: pa.Table) -> pa.Table:
            keys, sums, _ = _merge_requests(received)
            return self.requests(
                received["node"][0].as_py(),
                received["topic"][0].as_py(),
                keys,
                sums,
                level + 1,
            )

        replies = self.answer(
            grouped_requests.applyInArrow(forward_requests, REQUEST_SCHEMA), level + 1
        )
        return grouped_requests.cogroup(replies.groupBy("node", "topic")).applyInArrow(
            _forward_replies, REPLY_SCHEMA
        )


def decode_totals(replies: pa.Table) -> np.ndarray:
    """Decode the totals for one sender and topic, in key order."""
    parts = map(unpack, replies.sort_by("sender")["totals"].to_pylist())
    return np.concatenate([np.zeros(0, np.uint64), *parts])


def _merge_requests(
    received: pa.Table,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the distinct keys, their summed counts, and each request's indices into the distinct keys."""
    request_keys = [np.cumsum(unpack(keys)) for keys in received["keys"].to_pylist()]
    keys, key_indices = np.unique(np.concatenate(request_keys), return_inverse=True)
    sums = np.zeros(len(keys), np.uint64)
    np.add.at(
        sums,
        key_indices,
        np.concatenate([unpack(counts) for counts in received["counts"].to_pylist()]),
    )
    return (
        keys,
        sums,
        np.split(
            key_indices, np.cumsum([len(part) for part in request_keys[:-1]], dtype=int)
        ),
    )


def _reply_with_sums(received: pa.Table) -> pa.Table:
    _, sums, key_indices = _merge_requests(received)
    return _build_replies(received, key_indices, sums, int(np.count_nonzero(sums)))


def _forward_replies(received: pa.Table, replies: pa.Table) -> pa.Table:
    return _build_replies(
        received,
        _merge_requests(received)[2],
        decode_totals(replies),
        sum(replies["counted_keys"].to_pylist()),
    )


def _build_replies(
    received: pa.Table,
    key_indices: list[np.ndarray],
    totals: np.ndarray,
    counted_keys: int,
) -> pa.Table:
    return pa.table(
        {
            "node": received["sender"],
            "topic": received["topic"],
            "sender": received["node"],
            "totals": [compress_integers(totals[indices]) for indices in key_indices],
            "counted_keys": [counted_keys] + [0] * (len(key_indices) - 1),
        }
    )
