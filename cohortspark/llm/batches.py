"""Executor-side helpers for processing size-bounded Arrow text batches as NumPy arrays of bytes and words."""

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from cohortspark.llm.frames import spread, text_or_empty
from cohortspark.runtime import ship_package

BATCH_BYTES = 2**20
HASH_SEED = 42
ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

TextMetricsFn = Callable[[pa.Array], Mapping[str, np.ndarray | pa.Array]]


def text_metrics_struct(
    spark: SparkSession,
    text_col: str,
    metrics_fn: TextMetricsFn,
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Return a struct column of per-text metrics. `metrics_fn` receives about `batch_bytes` of whole texts per call."""
    ship_package(spark)
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(return_type))

    def compute_batch_metrics(texts: pa.Array) -> pa.Array:
        parts = [pa.array([], pa.struct(fields))]
        for row_slice in slice_by_bytes(texts, batch_bytes):
            metrics = metrics_fn(texts[row_slice])
            arrays = [
                pa.array(metrics[field.name]).cast(field.type) for field in fields
            ]
            parts.append(pa.StructArray.from_arrays(arrays, fields=fields))
        release_memory()
        return pa.concat_arrays(parts)

    return arrow_udf(compute_batch_metrics, return_type)(text_or_empty(text_col))


def with_text_metrics(
    docs: DataFrame,
    text_col: str,
    metrics_fn: TextMetricsFn,
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add the fields of `text_metrics_struct` as columns, replacing existing columns with the same names."""
    metrics = text_metrics_struct(
        docs.sparkSession, text_col, metrics_fn, schema, batch_bytes
    )
    return spread(docs).withColumns(
        {name: metrics[name] for name in StructType.fromDDL(schema).names}
    )


def release_memory() -> None:
    """Release unused Arrow memory to the OS. Workers outlive tasks and would otherwise retain their peak allocation."""
    pa.default_memory_pool().release_unused()


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and each text's offsets into them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def slice_by_bytes(texts: pa.Array, batch_bytes: int) -> Iterator[slice]:
    """Yield slices of roughly equal byte size. A slice exceeds `batch_bytes` by at most the size of its last text."""
    if len(texts):
        offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy() + 1)
        split_points = np.linspace(0, offsets[-1], -(-offsets[-1] // batch_bytes) + 1)
        for start, stop in pairwise(
            np.unique(np.searchsorted(offsets, split_points)).tolist()
        ):
            yield slice(start, stop)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace. Return a flat array of words and each text's offsets into it."""
    word_lists = pc.ascii_split_whitespace(texts)
    non_empty = pc.binary_length(word_lists.values).to_numpy() > 0
    offsets = word_lists.offsets.to_numpy()
    return word_lists.values.filter(non_empty), offsets - np.searchsorted(
        np.flatnonzero(~non_empty), offsets
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment offsets."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges [start, start + size) into one array."""
    offsets = sizes_to_offsets(sizes)
    indexes = np.repeat(starts - offsets[:-1], sizes)
    indexes += np.arange(offsets[-1])
    return indexes


def packed_argsort(values: np.ndarray) -> np.ndarray:
    """Argsort non-negative integers by packing each index into the low bits, which is much faster than `np.argsort`."""
    index_bits = len(values).bit_length()
    truncated_bits = max(0, int(values.max(initial=0)).bit_length() + index_bits - 64)
    packed = values.astype(np.uint64)
    packed >>= truncated_bits
    packed <<= index_bits
    packed |= np.arange(len(values), dtype=np.uint64)
    packed.sort()
    packed &= 2**index_bits - 1
    order = packed.view(np.int64)
    return order[np.argsort(values[order], kind="stable")] if truncated_bits else order


def as_bytes(texts: pa.Array) -> np.ndarray:
    """Convert each text to a Python `bytes` object."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def xxh64(texts: pa.Array) -> np.ndarray:
    """Return the unsigned XXH64 hash of each text, using the same seed as Spark's `xxhash64`."""
    return np.fromiter(
        map(xxhash.xxh64_intdigest, as_bytes(texts), repeat(HASH_SEED)),
        np.uint64,
        len(texts),
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64) + ODD_MULTIPLIER
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)
