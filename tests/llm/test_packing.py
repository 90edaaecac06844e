import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from cohortspark.llm import packing, queries
from cohortspark.llm.packing import (
    OpenWindows,
    DocumentPiece,
    pack_sequences,
    pack_stream,
    explode_pieces,
)
from tests.llm.corpus import EDGE_CASE_ROWS, counted
from tests.llm.test_token_counts import whole_text_encoder

TOKENIZER = "byte_bpe_50k.json"


def piece(number: int, size: int) -> DocumentPiece:
    return DocumentPiece(number, 0, size, np.arange(size, dtype="<u4").tobytes())


def test_placement_minimizes_sum_of_squared_counts():
    rng, windows = random.Random(0), OpenWindows(20)
    for doc_id in range(2_000):
        size = rng.randint(1, 20)

        def sum_of_squares(level):
            counts = Counter(dict(enumerate(windows.counts.tolist())))
            counts.update({level: -1, level + size: 1})
            return sum(counts[fill_level] ** 2 for fill_level in range(1, 20))

        candidate_levels = [
            level for level in range(21 - size) if level == 0 or windows.counts[level]
        ]
        assert windows.best_level(size) == min(
            reversed(candidate_levels), key=sum_of_squares
        )
        windows.place(piece(doc_id, size))
        assert windows.tokens == windows.counts @ np.arange(21)


def test_compatible_sizes_pack_with_little_padding_and_no_splits():
    sizes = random.Random(1).choices([2, 3], k=3_000)
    windows = list(pack_stream(map(piece, range(3_000), sizes), 9, fill_gaps=False))
    assert sum(map(len, windows)) == 3_000
    assert len(windows) <= sum(sizes) / 9 + 5


@pytest.mark.parametrize(("fill_gaps", "expected"), [(False, 100), (True, 60)])
def test_incompatible_sizes_are_flushed_at_buffer_limit(
    monkeypatch, fill_gaps, expected
):
    monkeypatch.setattr(packing, "MAX_OPEN_TOKENS", 59)
    input_pieces = iter([piece(doc_id, 6) for doc_id in range(100)])
    windows = pack_stream(input_pieces, 10, fill_gaps)
    first_window = next(windows)
    assert input_pieces.__length_hint__() == 90
    windows = [first_window, *windows]
    assert (len(windows), sum(part.size for window in windows for part in window)) == (
        expected,
        600,
    )


@pytest.mark.parametrize("fill_gaps", [False, True])
def test_packs_each_token_exactly_once_on_edge_cases(odd_docs, fill_gaps):
    sequences_df = pack_sequences(
        odd_docs, TOKENIZER, 100, end_id=1, pad_id=7, fill_gaps=fill_gaps
    )
    encode = whole_text_encoder(TOKENIZER)
    actual = Counter()
    for row in explode_pieces(sequences_df).collect():
        actual.update(
            (row.doc_id, *pair)
            for pair in enumerate(np.frombuffer(row.ids, "<u4").tolist(), row.start)
        )
    assert actual == Counter(
        (doc_id, *pair)
        for doc_id, text, _ in EDGE_CASE_ROWS
        for pair in enumerate([*encode(text or ""), 1])
    )
    for row in sequences_df.collect():
        padding = 0 if row.n_tokens in (1, 2, 4, 8, 16, 32, 64) else 100 - row.n_tokens
        assert np.frombuffer(row.ids, "<u4")[row.n_tokens :].tolist() == [7] * padding


def test_empty_input_returns_no_sequences(no_docs):
    assert explode_pieces(pack_sequences(no_docs, TOKENIZER, end_id=1)).collect() == []


def test_query_packs_documents_contiguously_with_little_padding(spark, tables, texts):
    encode = whole_text_encoder(TOKENIZER)
    pieces_df = queries.packed_pieces(spark, tables)
    token_ids = {
        doc_id: np.array([*encode(text), 1], "<u4") for doc_id, text in texts.items()
    }
    pieces = pieces_df.collect()
    doc_lengths = defaultdict(int)
    seq_lengths = defaultdict(int)
    for row in sorted(pieces, key=lambda row: row.start):
        assert (row.start, row.doc_tokens) == (
            doc_lengths[row.doc_id],
            len(token_ids[row.doc_id]),
        )
        assert row.ids_crc32 == zlib.crc32(
            token_ids[row.doc_id][row.start : row.start + row.length]
        )
        doc_lengths[row.doc_id] += row.length
    for row in sorted(pieces, key=lambda row: row.offset):
        assert row.offset == seq_lengths[row.sequence_id]
        seq_lengths[row.sequence_id] += row.length

    assert doc_lengths == {doc_id: len(tokens) for doc_id, tokens in token_ids.items()}
    assert max(seq_lengths.values()) == 2048 and sum(
        seq_lengths.values()
    ) > 0.97 * 2048 * len(seq_lengths)
    assert counted(queries.packed_pieces(spark, tables)) == Counter(map(tuple, pieces))
