"""Near-duplicate detection with SimHash fingerprints (Charikar 2002) of word shingles."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, struct, xxhash64

from cohortspark.llm.batches import (
    sizes_to_offsets,
    owners,
    concat_ranges,
    split_words,
    with_text_metrics,
    xxh64,
)
from cohortspark.llm.components import connected_components
from cohortspark.llm.frames import (
    column,
    salted_join,
    split_by_bitmap_filter,
    text_or_empty,
    with_group_aggregates,
)
from cohortspark.llm.gray_index import find_hamming_edges
from cohortspark.operators.lookup import join_null_safe
from cohortspark.runtime import materialize_columnar

_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.float64
)


def compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute each text's SimHash: the bits set in more than half of its shingle hashes, counting duplicates."""
    words, offsets = split_words(pc.ascii_lower(texts))
    word_counts = np.diff(offsets)
    separator = pa.scalar(" ", words.type)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, 0)
    num_windows = max(len(words) - shingle_words + 1, 0)
    shingles = pc.binary_join_element_wise(
        *(words[i : i + num_windows] for i in range(shingle_words)), separator
    )
    hash_bytes = (
        xxh64(shingles)[concat_ranges(offsets[:-1], shingle_counts)]
        .view(np.uint8)
        .reshape(-1, 8)
    )

    # A 256-bin histogram per byte takes 8 passes over the hashes, whereas counting bits would take 64.
    bin_offsets = 256 * owners(sizes_to_offsets(shingle_counts))
    majority_bytes = []
    for byte in hash_bytes.T:
        histogram = np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        majority_bytes.append(
            np.packbits(
                2 * (histogram @ _BITS_OF_BYTE) > shingle_counts[:, None], axis=1
            )
        )
    fingerprints = np.hstack(majority_bytes).view(np.uint64).ravel()

    short_rows = np.flatnonzero((word_counts > 0) & (shingle_counts == 0))
    fingerprints[short_rows] = xxh64(
        pc.binary_join(
            pa.LargeListArray.from_arrays(offsets, words).take(short_rows), separator
        )
    )
    return fingerprints


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    *,
    id_col: str = "doc_id",
    text_col: str = "text"
) -> DataFrame:
    """Return each row's id, 64-bit `fingerprint` as a long, `component_id` and `component_size`.

    ASCII letters are lowercased, and a text with fewer than `shingle_words` words is a single shingle. Fingerprints
    within Hamming distance `max_distance` are linked, and `component_id` is the lowest id in the connected component.
    Fingerprints are deduplicated before indexing, so large duplicate groups do not grow the index.

    Null or empty text has fingerprint 0 and is linked like any other. Duplicate rows are preserved. Rows with null
    ids are also linked, but `component_id` is null only if every id in the component is null. Other columns are
    ignored, and empty input returns an empty result.
    """
    components_df = _assign_components(
        docs, shingle_words, max_distance, id_col, text_col
    )
    component_id = col("first.id").alias("component_id")
    return components_df.select(
        col("id").alias(id_col), "fingerprint", component_id, "component_size"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    *,
    id_col: str = "doc_id",
    text_col: str = "text"
) -> DataFrame:
    """Keep the row with the lowest id in each `find_near_duplicates` component, with all its columns unchanged.

    Ties between equal or null ids are broken by text hash, and only one copy of a duplicate row is kept.
    """
    key_cols = ["id", "content"]
    duplicates_df = _assign_components(
        docs, shingle_words, max_distance, id_col, text_col
    ).filter("component_size > 1")
    is_canonical = expr("id <=> first.id AND content = first.content AS stays")
    duplicates_df = materialize_columnar(duplicates_df.select(*key_cols, is_canonical))
    key_exprs = [column(id_col), xxhash64(text_or_empty(text_col))]
    candidates_df, unique_df = split_by_bitmap_filter(
        docs,
        xxhash64(*key_exprs),
        duplicates_df.select(xxhash64(*key_cols).alias("key")),
    )
    keyed_df = candidates_df.select(struct("*"), *key_exprs).toDF("row", *key_cols)
    retained_df = join_null_safe(
        keyed_df,
        duplicates_df.filter("NOT stays").select(*key_cols),
        key_cols,
        "left_anti",
    )
    return unique_df.union(retained_df.dropDuplicates(key_cols).select("row.*"))


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, id_col: str, text_col: str
) -> DataFrame:
    """Return each row's `id`, `content` hash and `fingerprint`, with its component's canonical row (`first`) and size."""
    if shingle_words < 1 or max_distance < 0:
        raise ValueError("A shingle needs a word, and a distance cannot be negative.")

    def fingerprint_batch(texts: pa.Array) -> dict:
        return {
            "fingerprint": compute_fingerprints(texts, shingle_words).view(np.int64)
        }

    texts_df = docs.select(
        column(id_col).alias("id"), text_or_empty(text_col).alias("text")
    )
    hashed_df = with_text_metrics(
        texts_df, "text", fingerprint_batch, "fingerprint long"
    )
    hashed_df = materialize_columnar(
        hashed_df.selectExpr("id", "xxhash64(text) AS content", "fingerprint")
    )
    min_row = expr("min(struct(id IS NULL AS unnamed, id, content)) AS least")
    distinct_df = materialize_columnar(
        hashed_df.groupBy("fingerprint").agg(min_row, count("*").alias("copies"))
    )

    roots_df = connected_components(
        find_hamming_edges(distinct_df.select("fingerprint"), max_distance)
    ).toDF("fingerprint", "root")
    with_root_df = distinct_df.join(roots_df, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    aggregates = {"first": (F.min, "least"), "component_size": (F.sum, "copies")}
    components_df = with_group_aggregates(
        with_root_df, "root", "fingerprint", aggregates
    ).select("fingerprint", *aggregates)
    return salted_join(hashed_df, components_df, "fingerprint", "id")
