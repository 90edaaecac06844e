"""Pack tokenised documents into training sequences using sum-of-squares bin packing (Csirik et al. 2006).

Each task tokenises and packs its own partition in a streaming pass, so tokens are never shuffled.
"""

from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from itertools import accumulate, islice
from typing import Any, NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortspark.llm.batches import slice_by_bytes, release_memory
from cohortspark.llm.encoders import TEXT_BATCH_BYTES, Encoder, Vocabulary, encoder_of
from cohortspark.llm.frames import column, spread, text_or_empty
from cohortspark.runtime import ship_package

ID_BYTES = 4
MAX_OPEN_TOKENS = 2**23
OUTPUT_BATCH_TOKENS = 2**20
SEQUENCES_PER_TASK = 2**32


class DocumentPiece(NamedTuple):
    """A contiguous span of token ids at offset `start` in a document of `doc_tokens` tokens."""

    document: Any
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def size(self) -> int:
        """The number of tokens in this piece."""
        return len(self.ids) // ID_BYTES

    def part(self, start: int, stop: int) -> Self:
        """Return the slice of this piece covering tokens [`start`, `stop`)."""
        return self._replace(
            start=self.start + start, ids=self.ids[start * ID_BYTES : stop * ID_BYTES]
        )


class OpenWindows:
    """Partially filled windows (bins) of capacity `length`. `counts[level]` is how many hold `level` tokens."""

    def __init__(self, length: int):
        self.length = length
        self.counts = np.zeros(length + 1, np.int32)
        self.tokens = 0
        self._at_level: dict[int, list[list[DocumentPiece]]] = defaultdict(list)

    def best_level(self, size: int) -> int:
        """Return the fill level where adding `size` tokens minimises the sum of squared counts (highest on ties)."""
        max_level = self.length - size
        source_counts = self.counts[: max_level + 1]
        target_counts = self.counts[size:]
        cost_delta = 2 * (target_counts - source_counts) + 2
        cost_delta[1:][source_counts[1:] == 0] = np.iinfo(np.int32).max
        # Empty and full windows are not counted, so the first and last levels add nothing to the sum of squares.
        cost_delta[0] -= 1
        cost_delta[max_level] -= 1
        return max_level - int(cost_delta[::-1].argmin())

    def place(self, piece: DocumentPiece) -> list[DocumentPiece] | None:
        """Add a piece to a window at the best fill level. Return the window if it is now full, otherwise None."""
        level = self.best_level(piece.size)
        window = [piece]
        if level:
            window = self._at_level[level].pop()
            window.append(piece)
            self.counts[level] -= 1
        if level + piece.size == self.length:
            self.tokens -= level
            return window
        self._at_level[level + piece.size].append(window)
        self.counts[level + piece.size] += 1
        self.tokens += piece.size
        return None

    def close(self, fill_gaps: bool) -> Iterator[list[DocumentPiece]]:
        """Flush all open windows. With `fill_gaps`, split the least-filled windows to fill the others."""
        windows = deque(
            window
            for level in sorted(self._at_level)
            for window in self._at_level.pop(level)
        )
        self.counts[:], self.tokens = 0, 0
        while windows:
            window = windows.pop()
            gap = self.length - sum(piece.size for piece in window)
            while fill_gaps and gap and windows:
                piece = windows[0].pop()
                if piece.size > gap:
                    windows[0].append(piece.part(gap, piece.size))
                elif not windows[0]:
                    windows.popleft()
                window.append(piece.part(0, gap))
                gap -= window[-1].size
            yield window


def pack_stream(
    documents: Iterable[DocumentPiece], length: int, fill_gaps: bool
) -> Iterator[list[DocumentPiece]]:
    """Pack whole documents in arrival order, buffering at most about `MAX_OPEN_TOKENS` tokens."""
    windows = OpenWindows(length)
    for document in documents:
        for start in range(0, document.size, length):
            if full_window := windows.place(document.part(start, start + length)):
                yield full_window
        if windows.tokens > MAX_OPEN_TOKENS:
            yield from windows.close(fill_gaps)
    yield from windows.close(fill_gaps)


def pack_sequences(
    docs: DataFrame,
    tokenizer: str,
    length: int = 2048,
    *,
    end_id: int,
    pad_id: int = 0,
    fill_gaps: bool = True,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise the documents, append `end_id` to each, and pack them into sequences of at most `length` tokens.

    Returns `sequence_id` (unique but not consecutive), `n_tokens`, `ids` and `pieces`. `ids` holds little-endian
    uint32 token ids, padded to `length` unless their count is a power of two. See `explode_pieces` for `pieces`.

    A document longer than `length` is split into full sequences and a remainder. Others are placed whole. With
    `fill_gaps`, the least-filled windows still open at the end of a task are split to fill the other open windows;
    otherwise all are padded. Packing a stored table is deterministic across runs and retries with the same input
    splits, so write out freshly shuffled input first.

    A null or empty text yields only `end_id`. Every row is packed, including duplicates and rows with a null id.
    Other columns are ignored, and empty input returns no sequences.
    """
    if length < 1:
        raise ValueError("A sequence must hold at least one token.")
    ship_package(docs.sparkSession)
    vocabulary = Vocabulary.read(docs.sparkSession, tokenizer)
    texts = spread(
        docs.select(column(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    )
    piece_fields = f"`{id_col}` {texts.dtypes[0][1]}, start long, length long, doc_tokens long, offset long"
    schema = StructType.fromDDL(
        f"sequence_id long, n_tokens long, ids binary, pieces array<struct<{piece_fields}>>"
    )
    arrow_schema = to_arrow_schema(schema)
    padding = pad_id.to_bytes(ID_BYTES, "little") * length

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = pack_stream(
            _tokenise_batches(batches, encoder_of(vocabulary), end_id),
            length,
            fill_gaps,
        )
        indexed_windows = enumerate(
            windows, TaskContext.get().partitionId() * SEQUENCES_PER_TASK
        )
        sequences = (
            _build_sequence_row(sequence_id, window, padding)
            for sequence_id, window in indexed_windows
        )
        while rows := list(islice(sequences, OUTPUT_BATCH_TOKENS // length + 1)):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)
        release_memory()

    return texts.mapInArrow(pack_partition, schema)


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per document piece.

    A piece holds `length` token ids from position `start` of a document with `doc_tokens` tokens, and is stored at
    `offset` in sequence `sequence_id`.
    """
    ids = expr(
        f"substring(ids, int(offset * {ID_BYTES} + 1), int(length * {ID_BYTES}))"
    )
    return sequences.select(inline("pieces"), "sequence_id", "ids").withColumn(
        "ids", ids
    )


def _tokenise_batches(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, end_id: int
) -> Iterator[DocumentPiece]:
    end_bytes = end_id.to_bytes(ID_BYTES, "little")
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], TEXT_BATCH_BYTES):
            ids, offsets = encoder.ids(batch["text"][row_slice])
            release_memory()
            for doc_id, start, stop in zip(
                batch["id"][row_slice].to_pylist(),
                offsets.tolist(),
                offsets[1:].tolist(),
            ):
                yield DocumentPiece(
                    doc_id, 0, stop - start + 1, ids[start:stop].tobytes() + end_bytes
                )


def _build_sequence_row(
    sequence_id: int, window: list[DocumentPiece], padding: bytes
) -> dict:
    ids = b"".join(piece.ids for piece in window)
    *offsets, n_tokens = accumulate((piece.size for piece in window), initial=0)
    return {
        "sequence_id": sequence_id,
        "n_tokens": n_tokens,
        "ids": ids if n_tokens.bit_count() == 1 else ids + padding[len(ids) :],
        "pieces": [
            (p.document, p.start, p.size, p.doc_tokens, offset)
            for p, offset in zip(window, offsets)
        ],
    }
