"""Line-level deduplication: remove blocks of lines that occur in an earlier document, using pairwise alignment.

Every line is hashed and counted across the corpus. A line shorter than the minimum block size is also hashed together
with enough following lines to reach it. Lines and spans that reach the minimum are anchors, and a document's
candidate sources (`partner`) are the documents where its anchors first occur. There are therefore never more pairs
than lines, however many documents share a line. The candidate with the rarest anchor is aligned first, since it is
the most likely source; the others are aligned only if their anchors still have unmatched lines. There is no
frequency cutoff, so passages and full duplicates shared by thousands of documents are also found.
"""

import bisect
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import accumulate, groupby, islice
from operator import itemgetter

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    bit_or,
    call_function,
    coalesce,
    col,
    expr,
    get,
    inline,
    lit,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortspark.llm.batches import BATCH_BYTES, as_bytes, slice_by_bytes
from cohortspark.llm.frames import (
    column,
    salted_join,
    split_by_bitmap_filter,
    text_or_empty,
    with_group_aggregates,
)
from cohortspark.llm.patience import find_common_blocks
from cohortspark.operators.lookup import join_null_safe
from cohortspark.runtime import materialize_columnar, ship_package

MIN_BLOCK_CHARS = 32
ROWS_PER_STEP = 256
SIGNATURE_WORDS = 8


def drop_repeated_blocks(
    docs: DataFrame,
    min_block_chars: int = MIN_BLOCK_CHARS,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove from each text the blocks of lines that also occur in a document with a lower id.

    Lines are split on line feeds and must match exactly. A block needs at least `min_block_chars` characters,
    excluding whitespace around each line, so short coincidental matches are kept. A line is never removed from the
    first document that contains it. Adds `n_removed_lines` and `removed_blocks`, which lists each block's zero-based
    first line (`start`), number of `lines`, and source location (`source_id`, `source_start`).

    Every row is returned; a full duplicate ends up with an empty text. Null or empty texts and rows with a null id
    are unchanged. Rows with the same id are not deduplicated against each other, so duplicate rows get the same
    result. Existing columns with the output names are overwritten, and all others are preserved.
    """
    if min_block_chars < 1:
        raise ValueError("A block needs at least one character.")
    ship_package(docs.sparkSession)
    join_keys = ["id", "content"]
    key_cols = [column(id_col), xxhash64(text_or_empty(text_col))]
    texts = (
        docs.select(*key_cols, text_or_empty(text_col))
        .toDF(*join_keys, "text")
        .where("id IS NOT NULL")
    )
    shared_lines = materialize_columnar(_find_shared_lines(texts, min_block_chars))
    edits = materialize_columnar(_align_documents(shared_lines, min_block_chars))

    candidates, unchanged = split_by_bitmap_filter(
        docs, xxhash64(*key_cols), edits.select(xxhash64(*join_keys).alias("key"))
    )
    joined = join_null_safe(
        candidates.select(struct("*"), *key_cols).toDF("row", *join_keys),
        edits,
        join_keys,
    )
    empty_blocks = array().cast(edits.schema["blocks"].dataType)
    blocks = coalesce("blocks", empty_blocks)
    deduped_text = arrow_udf(_remove_blocks, "binary")(
        col("row")[text_col].cast("string"), blocks
    ).cast("string")
    edited = joined.select(
        _with_removed_blocks(
            col("row").withField(f"`{text_col}`", deduped_text), blocks
        )
    )
    return (
        unchanged.select(_with_removed_blocks(struct("*"), empty_blocks))
        .union(edited)
        .select("row.*")
    )


def _with_removed_blocks(row: Column, blocks: Column) -> Column:
    num_removed_lines = aggregate(
        blocks, lit(0).cast("long"), lambda acc, block: acc + block["lines"]
    )
    return (
        row.withField("n_removed_lines", num_removed_lines)
        .withField("removed_blocks", blocks)
        .alias("row")
    )


def _hash_lines(
    text: bytes, min_block_chars: int
) -> Iterator[tuple[int, int, int, bytes]]:
    """Yield (position, line count, character count, hash) for each line.

    For a short non-blank line, also yield the shortest block that starts there and reaches `min_block_chars`, if any.
    """
    lines = text.split(b"\n")
    char_counts = [len(line.strip().decode(errors="replace")) for line in lines]
    offsets = [0, *accumulate(char_counts)]
    for pos, line in enumerate(lines):
        yield pos, 1, char_counts[pos], xxhash.xxh3_128_digest(line)
        if 0 < char_counts[pos] < min_block_chars <= offsets[-1] - offsets[pos]:
            stop = bisect.bisect_left(offsets, offsets[pos] + min_block_chars)
            yield pos, stop - pos, offsets[stop] - offsets[pos], xxhash.xxh3_128_digest(
                b"\n".join(lines[pos:stop])
            )


def _find_shared_lines(texts: DataFrame, min_block_chars: int) -> DataFrame:
    """Return each document's hashed `lines` that also occur in other documents.

    Each line has the lowest id of any document containing it (`first`) and its occurrence count (`uses`), and sets
    one bit in the document's `signature` bitmap.
    """
    line_ddl = "at int, span int, chars int, hash binary"
    line_type = pa.struct(to_arrow_schema(StructType.fromDDL(line_ddl)))

    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in slice_by_bytes(batch["text"], BATCH_BYTES)
        ):
            line_hashes = [
                list(_hash_lines(text, min_block_chars))
                for text in as_bytes(chunk["text"])
            ]
            yield chunk.drop_columns("text").append_column(
                "lines", pa.array(line_hashes, pa.list_(line_type))
            )

    hashed = texts.mapInArrow(
        hash_lines,
        f"id {texts.dtypes[0][1]}, content long, lines array<struct<{line_ddl}>>",
    )
    lines = materialize_columnar(hashed.select("id", "content", inline("lines")))
    aggs = {"first": (F.min, "id"), "last": (F.max, "id"), "uses": (F.sum, lit(1))}
    shared_lines = with_group_aggregates(lines, "hash", "id", aggs).where(
        "first < last"
    )
    word_index, mask = _signature_word_and_mask(col("hash"))
    signature = array(
        *(
            bit_or(when(word_index == i, mask).otherwise(0))
            for i in range(SIGNATURE_WORDS)
        )
    )
    return shared_lines.groupBy("id", "content").agg(
        expr(
            "sort_array(collect_set(struct(at, span, chars, hash, first, uses))) AS lines"
        ),
        signature.alias("signature"),
    )


def _signature_word_and_mask(line_hash: Column) -> tuple[Column, Column]:
    """Return a line's word index and bit mask in the signature bitmap."""
    hash_code = F.hash(line_hash)
    mask = call_function("shiftleft", lit(1).cast("long"), hash_code.bitwiseAND(63))
    return pmod(shiftright(hash_code, 6), lit(SIGNATURE_WORDS)), mask


def _find_candidate_documents(
    shared_lines: DataFrame, min_block_chars: int
) -> DataFrame:
    """Return each document's candidate sources, with their rarest anchor's count (`uses`) and `lines` that may match.

    Filtering by signature avoids shuffling all of a long source to every document that shares a frequent line with it.
    """
    pairs = (
        shared_lines.select("id", "content", "signature", inline("lines"))
        .where(f"first < id AND chars >= {min_block_chars}")
        .groupBy("id", "content", "signature", col("first").alias("partner"))
        .agg(F.min("uses").alias("uses"))
    )

    def may_match(line: Column) -> Column:
        word_index, mask = _signature_word_and_mask(line["hash"])
        return get("signature", word_index).bitwiseAND(mask) != 0

    candidates = salted_join(
        pairs, shared_lines.selectExpr("id AS partner", "lines"), "partner", "id"
    )
    return candidates.withColumn("lines", F.filter("lines", may_match)).drop(
        "signature"
    )


def _align_documents(shared_lines: DataFrame, min_block_chars: int) -> DataFrame:
    """Return the `blocks` to remove from each affected document, streaming its candidate sources one at a time."""
    candidates = _find_candidate_documents(shared_lines, min_block_chars)
    targets = shared_lines.selectExpr(
        "id", "content", "id AS partner", "0L AS uses", "lines"
    )
    ordered = (
        targets.unionByName(candidates)
        .repartition("id")
        .sortWithinPartitions("id", "content", "uses", "partner")
    )
    id_type = dict(shared_lines.dtypes)["id"]
    block_ddl = f"struct<start int, lines int, source_id {id_type}, source_start int>"
    schema = StructType.fromDDL(
        f"id {id_type}, content long, blocks array<{block_ddl}>"
    )
    arrow_schema = to_arrow_schema(schema)

    def iter_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        chunks = (
            batch.slice(i, ROWS_PER_STEP)
            for batch in batches
            for i in range(0, len(batch), ROWS_PER_STEP)
        )
        for _, rows in groupby(
            (row for chunk in chunks for row in chunk.to_pylist()),
            itemgetter("id", "content"),
        ):
            target = next(rows)
            if blocks := _find_duplicate_blocks(target["lines"], rows, min_block_chars):
                yield {
                    "id": target["id"],
                    "content": target["content"],
                    "blocks": blocks,
                }

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edits = iter_edits(batches)
        while rows := list(islice(edits, ROWS_PER_STEP)):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return ordered.mapInArrow(align_partition, schema)


def _find_duplicate_blocks(
    lines: list[dict], candidates: Iterable[dict], min_block_chars: int
) -> list[dict]:
    by_hash = defaultdict(list)
    anchors_by_source = defaultdict(list)
    line_sources = {}
    for line in lines:
        if line["span"] == 1:
            by_hash[line["hash"]].append(line)
        if line["chars"] >= min_block_chars:
            anchors_by_source[line["first"]].append(line)
    for candidate in candidates:
        anchors = anchors_by_source[candidate["partner"]]
        if all(
            line["at"] + i in line_sources
            for line in anchors
            for i in range(line["span"])
        ):
            continue
        positions = {line["hash"]: line["at"] for line in candidate["lines"]}
        common = by_hash.keys() & positions.keys()
        target = _insert_gap_sentinels(
            sorted(
                (line for key in common for line in by_hash[key]), key=itemgetter("at")
            )
        )
        source = _insert_gap_sentinels(
            line for line in candidate["lines"] if line["hash"] in common
        )
        matches = [
            (target[i]["at"], source[j]["at"], size)
            for i, j, size in find_common_blocks(
                *([line["hash"] for line in side] for side in (target, source))
            )
            if sum(line["chars"] for line in target[i : i + size]) >= min_block_chars
        ]
        # Also match anchors directly: if short lines repeat in a document, the diff may have aligned them elsewhere.
        matches += [
            (line["at"], positions[line["hash"]], line["span"])
            for line in anchors
            if line["hash"] in positions
        ]
        for start, source_start, size in matches:
            for pos in range(start, start + size):
                line_sources.setdefault(
                    pos, (candidate["partner"], source_start - start)
                )

    blocks = []
    for pos, (source_id, offset) in sorted(line_sources.items()):
        if line_sources.get(pos - 1) == (source_id, offset):
            blocks[-1]["lines"] += 1
        else:
            blocks.append(
                {
                    "start": pos,
                    "lines": 1,
                    "source_id": source_id,
                    "source_start": pos + offset,
                }
            )
    return blocks


def _insert_gap_sentinels(lines: Iterable[dict]) -> list[dict]:
    """Insert a sentinel that matches nothing in place of each run of omitted lines."""
    result = []
    for line in lines:
        if result and line["at"] > result[-1]["at"] + 1:
            result.append({"hash": object()})
        result.append(line)
    return result


def _remove_blocks(texts: pa.Array, blocks: pa.Array) -> pa.Array:
    result = as_bytes(texts)
    for i, doc_blocks in enumerate(blocks.to_pylist()):
        if doc_blocks:
            to_remove = {
                pos
                for block in doc_blocks
                for pos in range(block["start"], block["start"] + block["lines"])
            }
            result[i] = b"\n".join(
                line
                for pos, line in enumerate(result[i].split(b"\n"))
                if pos not in to_remove
            )
    return pa.array(result, pa.binary())
