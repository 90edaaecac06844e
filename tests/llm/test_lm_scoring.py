import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from cohortspark.llm import queries
from cohortspark.llm.automaton import END, NgramAutomaton, Smoothing, build_ngram_tables
from cohortspark.llm.batches import splitmix64, packed_argsort
from cohortspark.llm.count_exchange import CountExchange, compress_integers, unpack
from cohortspark.llm.lm_scoring import score_documents
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    lower,
    generate_text,
    split_words,
)


def brute_force(rows: list[tuple], is_train, order: int) -> list[tuple]:
    """Compute reference scores by interpolating token probabilities from raw n-gram counts, without an automaton."""
    smoothing = Smoothing()
    tokenized_docs = [["<begin>", *split_words(lower(row[1])), ""] for row in rows]
    ngram_counts = Counter()
    context_counts = Counter()

    def get_ngrams(tokens, pos):
        return [tuple(tokens[pos - n : pos + 1]) for n in range(min(order, pos + 1))]

    for row, tokens in zip(rows, tokenized_docs):
        for pos in range(1, len(tokens) if is_train(row[0]) else 0):
            ngram_counts.update(get_ngrams(tokens, pos))
            context_counts.update(ngram[:-1] for ngram in get_ngrams(tokens, pos))
    total_tokens = context_counts[()]
    vocab_size = sum(len(ngram) == 1 for ngram in ngram_counts)

    scored_rows = []
    for row, tokens in zip(rows, tokenized_docs):
        n_in_vocab = unigram_score = score = 0
        for pos in range(1, len(tokens)):
            unigram, *higher_order_ngrams = get_ngrams(tokens, pos)
            prob = (ngram_counts[unigram] + 0.1) / (
                total_tokens + 0.1 * (vocab_size + 1)
            )
            n_in_vocab = n_in_vocab + (ngram_counts[unigram] > 0)
            unigram_score = unigram_score + math.log10(prob)
            for ngram in higher_order_ngrams:
                if context_count := context_counts[ngram[:-1]]:
                    prior = smoothing.novelty * context_count**smoothing.growth
                    prob = (ngram_counts[ngram] + prior * prob) / (
                        context_count + prior
                    )
            score += math.log10(prob)
        scored_rows.append(
            (
                row[0],
                not is_train(row[0]),
                len(tokens) - 1,
                n_in_vocab,
                total_tokens,
                unigram_score,
                score,
            )
        )
    return scored_rows


def assert_scores(df, expected: list[tuple]) -> None:
    actual, expected = (
        sorted(rows, key=lambda row: (repr(row[:5]), row[5]))
        for rows in (df.collect(), expected)
    )
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    np.testing.assert_allclose(
        [row[5:] for row in actual],
        [row[5:] for row in expected],
        rtol=1e-10,
        atol=1e-9,
    )


@pytest.mark.parametrize("numbers", [[], [0], [255, 256], [2**64 - 1, 0, 2**40]])
def test_integer_compression_round_trips(numbers):
    assert unpack(compress_integers(np.array(numbers, np.uint64))).tolist() == numbers


@pytest.mark.parametrize(
    "numbers", [[], [3, 1, 3, 0], [2**64 - 1, 2**64 - 3, 5, 2**64 - 2, 4]]
)
def test_packed_argsort_is_exact_when_only_low_bits_differ(numbers):
    assert packed_argsort(np.array(numbers, np.uint64)).tolist() == sorted(
        range(len(numbers)), key=numbers.__getitem__
    )


def test_count_exchange_adds_levels_to_limit_fan_out():
    exchanges = [
        CountExchange.among(n_senders) for n_senders in (0, 1, 200, 257, 10**7)
    ]
    assert [(ex.fan_out, ex.levels) for ex in exchanges] == [
        (1, 1),
        (1, 1),
        (200, 1),
        (17, 2),
        (216, 3),
    ]


def test_transition_probabilities_sum_to_one_for_every_state():
    unk_id = 6
    tokens = np.array([*random.Random(0).choices(range(unk_id), k=300), END], np.int32)
    tables = build_ngram_tables(
        tokens, splitmix64(np.arange(unk_id + 1)), np.ones(len(tokens), bool), order=4
    )
    counts = [table.count for table in tables]
    automaton = NgramAutomaton.compile(
        tables, counts, Smoothing().unigram(counts[0], len(tokens), unk_id), Smoothing()
    )
    for state in set(automaton.targets.tolist()):
        _, log_probs = automaton.step(np.full(unk_id + 1, state), np.arange(unk_id + 1))
        assert (10**log_probs).sum() == pytest.approx(1)


@pytest.mark.parametrize("order", [1, 2, 4])
def test_scores_match_brute_force_on_edge_cases(odd_docs, order):
    scores_df = score_documents(odd_docs, col("doc_id") % 2 == 0, order)
    assert_scores(
        scores_df,
        brute_force(
            EDGE_CASE_ROWS, lambda doc_id: doc_id is not None and doc_id % 2 == 0, order
        ),
    )


def test_multiple_blocks_and_exchange_levels_do_not_affect_scores(spark):
    rows = [(doc_id, generate_text(doc_id % 70, doc_id % 90)) for doc_id in range(100)]
    scores_df = score_documents(
        documents(spark, rows), col("doc_id") < 80, block_bytes=1_500, max_fan_out=3
    )
    assert_scores(scores_df, brute_force(rows, lambda doc_id: doc_id < 80, 3))


def test_uses_bucketed_scan_and_drops_temporary_tables(spark, odd_docs, capsys):
    score_documents(odd_docs, lit(True), order=1).explain()
    plan = capsys.readouterr().out
    assert "Bucketed: true" in plan and plan.count("Exchange") == 1
    assert spark.catalog.listTables(pattern="cohortspark_*") == []


def test_handles_empty_training_set_and_empty_input(spark, no_docs):
    untrained_df = score_documents(documents(spark, [(1, "a b")]), lit(False))
    assert_scores(untrained_df, [(1, True, 3, 0, 0, 0.0, 0.0)])
    assert score_documents(no_docs, lit(True)).collect() == []


def test_query_matches_brute_force_and_beats_unigram_baseline_on_holdout(
    spark, tables, texts
):
    expected = brute_force(
        list(texts.items()),
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 10 != 0,
        3,
    )
    assert_scores(queries.language_model_scores(spark, tables), expected)
    assert (
        np.mean(
            [
                score > unigram_score
                for _, held_out, *_, unigram_score, score in expected
                if held_out
            ]
        )
        > 0.6
    )
