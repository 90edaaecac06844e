import os
import random
from collections import Counter

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers

from cohortspark.llm import encoders, queries
from cohortspark.llm.batches import slice_by_bytes
from cohortspark.llm.encoders import Encoder, Vocabulary
from cohortspark.llm.token_counts import with_token_counts
from tests.llm.corpus import EDGE_CASE_ROWS, counted

TOKENIZER_FILES = ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"]


def whole_text_encoder(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_segmented_encoding_matches_whole_text_despite_cache_eviction(
    spark, name, monkeypatch
):
    monkeypatch.setattr(encoders, "REMEMBERED_SEGMENTS", 100)
    fragments = [
        *"      aab1.,'\n\n\t\r\x1c\x7f\u0085   　▁é́東😀Σ",
        "'s",
        "the",
        "<s>",
        "<|endoftext|>",
    ]
    rng = random.Random(0)
    encoder = Encoder(Vocabulary.read(spark, name))
    encode = whole_text_encoder(name)
    assert encoder.cuts_texts
    for _ in range(20):
        batch = [
            "".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(300)
        ]
        ids, offsets = encoder.ids(pa.array(["skipped", *batch])[1:])
        assert [
            ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
        ] == list(map(encode, batch))


def test_skips_segmentation_when_tokens_span_spaces():
    vocabulary = {"?": 0, "f": 1, " ": 2, "t": 3, "f ": 4, "f t": 5}
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.BPE(vocabulary, [("f", " "), ("f ", "t")], unk_token="?")
    )
    encoder = Encoder(Vocabulary(tokenizer.to_str().encode(), is_sentencepiece=False))
    assert encoder.lengths(pa.array(["f t", "t t"])).tolist() == [1, 3]


def test_batches_are_balanced_by_bytes():
    texts = pa.array(["x" * 999] + ["y" * 9] * 300)
    assert list(slice_by_bytes(texts, 1_000)) == [
        slice(0, 1),
        slice(1, 101),
        slice(101, 201),
        slice(201, 301),
    ]
    assert list(slice_by_bytes(texts[:0], 1_000)) == []


@pytest.mark.parametrize("name", TOKENIZER_FILES[:2])
def test_counts_tokens_for_each_edge_case_row(odd_docs, name):
    encode = whole_text_encoder(name)
    result = with_token_counts(odd_docs, name, batch_bytes=1_000)
    expected = [
        (doc_id, len((text or "").encode()), len(encode(text or "")), "my size")
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert counted(result, "doc_id", "n_bytes", "n_tokens", "size") == Counter(expected)


def test_empty_input_returns_no_rows(no_docs):
    assert with_token_counts(no_docs, TOKENIZER_FILES[0]).collect() == []


def test_query_flags_documents_exceeding_context_window(spark, tables, texts):
    encode = whole_text_encoder(TOKENIZER_FILES[0])
    lengths = {doc_id: len(encode(text)) for doc_id, text in texts.items()}
    expected = [
        (doc_id, len(texts[doc_id].encode()), length, length > 4096)
        for doc_id, length in lengths.items()
    ]
    assert counted(queries.token_counts(spark, tables)) == Counter(expected)
