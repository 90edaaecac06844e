"""Score documents with an unpruned n-gram language model trained on the corpus itself.

The model grows with the corpus, so it is never broadcast or collected. Documents are stored as token blocks. Each
block computes local n-gram counts and exchanges them for the global counts across all blocks. These are enough to
build the part of the backoff automaton reachable from the block's texts and to score those texts. The global counts
are shuffled to the materialized blocks, so the tokens themselves are never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    lit,
    monotonically_increasing_id,
    shiftrightunsigned,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, StructType

from cohortspark.llm.automaton import (
    END,
    NgramAutomaton,
    NgramTable,
    Smoothing,
    build_ngram_tables,
)
from cohortspark.llm.batches import (
    slice_by_bytes,
    sizes_to_offsets,
    packed_argsort,
    split_words,
    xxh64,
)
from cohortspark.llm.count_exchange import (
    MAX_FAN_OUT,
    REQUEST_SCHEMA,
    CountExchange,
    compress_integers,
    decode_totals,
    unpack,
)
from cohortspark.llm.frames import column, materialize_bucketed, spread, text_or_empty
from cohortspark.runtime import materialize_columnar, ship_package

BLOCK_BYTES = 8 * 2**20
MIN_KEY_BITS = 48
SPARE_KEY_BITS = 20


@dataclass(frozen=True)
class _TokenBlock:
    """A block of documents encoded as one `tokens` array, where each token is an index into the word `hashes`."""

    node: int
    documents: pa.StructArray
    tokens: np.ndarray
    hashes: np.ndarray

    @classmethod
    def at(cls, blocks: pa.Table | pa.RecordBatch, row: int) -> Self:
        tokens, hashes = (
            unpack(blocks[name][row].as_py()) for name in ("tokens", "hashes")
        )
        return cls(
            blocks["node"][row].as_py(),
            blocks["documents"][row].values,
            tokens.astype(np.int32),
            hashes,
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(np.flatnonzero(self.tokens == END), prepend=-1)

    def ngrams(self, order: int, key_bits: int) -> list[NgramTable]:
        training_mask = np.repeat(
            self.documents.field("training").to_numpy(zero_copy_only=False),
            self.lengths,
        )
        unigrams, *higher_orders = build_ngram_tables(
            self.tokens, self.hashes, training_mask, order
        )
        return [
            unigrams,
            *(
                table._replace(key=table.key << (64 - key_bits))
                for table in higher_orders
            ),
        ]


def score_documents(
    docs: DataFrame,
    training: Column,
    order: int = 3,
    smoothing: Smoothing = Smoothing(),
    *,
    block_bytes: int = BLOCK_BYTES,
    max_fan_out: int = MAX_FAN_OUT,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Train an n-gram model of the given `order` on rows where `training` is true, and score every text in full.

    Each text is tokenised into ASCII-lowercased words plus one end token. Returns each row's id, `held_out`,
    `n_tokens`, `n_known` (tokens seen in training), `train_tokens` (corpus total), and the text's log10 probability
    under the unigram model (`base_score`) and under the automaton (`score`). To score one corpus with a model trained
    on another, pass their union. `block_bytes` and `max_fan_out` partition the work and do not affect the results.

    Words are keyed by 64-bit hashes. Higher-order n-gram keys use `SPARE_KEY_BITS` more bits than the corpus's
    token count, so at most about one in a million collides and shares its count with another.

    A null or empty text yields only the end token. A null `training` is treated as false. Every row is counted and
    returned, including duplicates and rows with a null id. With no training rows, every token is out of vocabulary
    and scores 0. Other columns are ignored, and empty input returns an empty result.
    """
    if order < 1:
        raise ValueError("The order must be at least 1.")
    ship_package(docs.sparkSession)
    document = struct(
        column(id_col).alias("id"), coalesce(training, lit(False)).alias("training")
    )
    texts = docs.select(
        document.alias("document"), text_or_empty(text_col).alias("text")
    )
    blocks = materialize_bucketed(_blocks(spread(texts), block_bytes), "node")
    token_sums = (zeroifnull(F.sum(name)) for name in ("n_tokens", "train_tokens"))
    n_blocks, total_tokens, train_tokens = blocks.agg(count("*"), *token_sums).first()
    exchange = CountExchange.among(n_blocks, max_fan_out)
    key_bits = min(64, max(MIN_KEY_BITS, total_tokens.bit_length() + SPARE_KEY_BITS))

    responses = materialize_columnar(
        _count_corpus_ngrams(blocks, exchange, range(1, 2), key_bits)
    )
    vocab_size = responses.agg(F.sum("counted_keys")).first()[0] or 0
    if order > 1:
        responses = responses.union(
            _count_corpus_ngrams(blocks, exchange, range(2, order + 1), key_bits)
        )

    def score_block(block_table: pa.Table, block_responses: pa.Table) -> pa.Table:
        block = _TokenBlock.at(block_table, 0)
        tables = block.ngrams(order, key_bits)
        counts = _decode_ngram_counts(tables, block_responses)
        # Drop the keys and local counts: they are no longer needed and use over half of the tables' memory.
        tables = [table._replace(key=None, count=None) for table in tables]
        unigram_probs = smoothing.unigram(counts[0], train_tokens, vocab_size)
        log_probs = NgramAutomaton.compile(
            tables, counts, unigram_probs, smoothing
        ).read(block.tokens)
        doc_offsets = sizes_to_offsets(block.lengths)[:-1]
        return pa.table(
            {
                "id": block.documents.field("id"),
                "held_out": pc.invert(block.documents.field("training")),
                "n_tokens": block.lengths,
                "n_known": np.add.reduceat(
                    (counts[0] > 0)[block.tokens], doc_offsets, dtype=np.int64
                ),
                "train_tokens": np.full(len(doc_offsets), train_tokens),
                "base_score": np.add.reduceat(
                    np.log10(unigram_probs)[block.tokens], doc_offsets
                ),
                "score": np.add.reduceat(log_probs, doc_offsets),
            }
        )

    metric_fields = "held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    schema = f"id {texts.select('document.id').dtypes[0][1]}, {metric_fields}"
    scored = (
        blocks.groupBy("node")
        .cogroup(responses.groupBy("node"))
        .applyInArrow(score_block, schema)
    )
    return scored.withColumnRenamed("id", id_col)


def _blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], block_bytes):
                yield _encode_block(
                    batch["document"][row_slice], batch["text"][row_slice]
                )

    schema = StructType.fromDDL(
        "tokens binary, hashes binary, n_tokens long, train_tokens long"
    )
    blocks = texts.mapInArrow(
        tokenise, schema.add("documents", ArrayType(texts.schema["document"].dataType))
    )
    return blocks.withColumn(
        "node", shiftrightunsigned(xxhash64(monotonically_increasing_id()), 1)
    )


def _encode_block(documents: pa.StructArray, texts: pa.Array) -> pa.RecordBatch:
    words, doc_offsets = split_words(pc.ascii_lower(texts))
    encoded = words.dictionary_encode()
    # Frequent words get small token ids, which compress well. The end token is hashed as the empty string.
    frequency_order = np.argsort(-np.bincount(encoded.indices.to_numpy()))
    token_ids = np.argsort(frequency_order) + 1
    hashes = np.concatenate(
        [xxh64(pa.array([""])), xxh64(encoded.dictionary)[frequency_order]]
    )
    lengths = np.diff(doc_offsets) + 1
    return pa.record_batch(
        {
            "tokens": [
                compress_integers(
                    np.insert(
                        token_ids[encoded.indices.to_numpy()], doc_offsets[1:], END
                    )
                )
            ],
            "hashes": [compress_integers(hashes)],
            "n_tokens": [lengths.sum()],
            "train_tokens": [
                lengths[
                    documents.field("training").to_numpy(zero_copy_only=False)
                ].sum()
            ],
            "documents": pa.ListArray.from_arrays([0, len(documents)], documents),
        }
    )


def _count_corpus_ngrams(
    blocks: DataFrame, exchange: CountExchange, orders: range, key_bits: int
) -> DataFrame:
    """Return exchange responses with the global training counts of each block's n-grams of the given orders."""

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            _TokenBlock.at(batch, row) for batch in batches for row in range(len(batch))
        ):
            for n, table in zip(
                orders, block.ngrams(orders[-1], key_bits)[orders[0] - 1 :]
            ):
                key_order = packed_argsort(table.key)
                yield from exchange.requests(
                    block.node, n, table.key[key_order], table.count[key_order]
                ).to_batches()

    return exchange.answer(
        blocks.select("node", "documents", "tokens", "hashes").mapInArrow(
            build_requests, REQUEST_SCHEMA
        )
    )


def _decode_ngram_counts(
    tables: list[NgramTable], responses: pa.Table
) -> list[np.ndarray]:
    counts = []
    for n, table in enumerate(tables, start=1):
        totals = np.zeros(len(table.key))
        totals[packed_argsort(table.key)] = decode_totals(
            responses.filter(pc.equal(responses["topic"], n))
        )
        # Cap each n-gram's count at its prefix's count, so probabilities stay below 1 despite hash collisions.
        counts.append(
            np.minimum(totals, counts[-1][table.prefix]) if counts else totals
        )
    return counts
