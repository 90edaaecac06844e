"""An n-gram language model as a weighted automaton with failure arcs (Allauzen, Mohri and Roark 2003).

Each state is a history seen in training. It has an arc for each token observed after that history, and a failure
arc that backs off by dropping the oldest token. The root state (the empty history) has an arc for every token.

This module operates on a single stream of zero-based token IDs, in which each text is terminated by `END`. `END`
also serves as the history for the first word of a text.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

from cohortspark.llm.batches import (
    ODD_MULTIPLIER,
    sizes_to_offsets,
    splitmix64,
    packed_argsort,
)

END = 0
ROOT = 0
LANE_TOKENS = 32


class NgramTable(NamedTuple):
    """The distinct n-grams of one order in a token stream.

    `prefix` and `suffix` index the (n-1)-grams obtained by dropping the last and the first token, respectively.
    `key` is a hash that is stable across streams, and `count` is the frequency in this stream's training texts.
    """

    prefix: np.ndarray
    suffix: np.ndarray
    token: np.ndarray
    key: np.ndarray
    count: np.ndarray


def build_ngram_tables(
    tokens: np.ndarray, hashes: np.ndarray, train_mask: np.ndarray, order: int
) -> list[NgramTable]:
    """Build one table per n-gram order up to `order`, sorted by prefix and token. N-grams never span two texts."""
    zeros = np.zeros(len(hashes), np.int32)
    token_ids = np.arange(len(hashes), dtype=np.int32)
    tables = [
        NgramTable(
            zeros,
            zeros,
            token_ids,
            hashes,
            np.bincount(tokens[train_mask], minlength=len(hashes)),
        )
    ]
    # The stream ends with END, so rolling it by one also gives the first text END as its history.
    ids_by_end = tokens
    valid_mask = np.ones(len(tokens), bool)
    inside_text = np.roll(tokens, 1) != END
    for _ in range(1, order):
        ends = np.flatnonzero(valid_mask)
        codes = (
            np.roll(ids_by_end, 1)[ends].astype(np.int64) * len(hashes) + tokens[ends]
        )
        sort_idx = packed_argsort(codes)
        ends = ends[sort_idx]
        is_new = np.diff(codes[sort_idx], prepend=-1) != 0
        first = ends[is_new]
        ids = np.cumsum(is_new, dtype=np.int32) - 1
        prefix = ids_by_end[first - 1]
        suffix = ids_by_end[first]
        token = tokens[first]
        key = splitmix64(tables[-1].key[prefix] * ODD_MULTIPLIER + hashes[token])
        tables.append(
            NgramTable(
                prefix,
                suffix,
                token,
                key,
                np.bincount(ids[train_mask[ends]], minlength=len(first)),
            )
        )
        ids_by_end = np.zeros(len(tokens), np.int32)
        ids_by_end[ends] = ids
        valid_mask = np.roll(valid_mask, 1) & inside_text
    return tables


@dataclass(frozen=True)
class Smoothing:
    """Converts counts to probabilities that sum to 1 for each history, with one out-of-vocabulary class.

    Unigrams get a pseudocount of `additive`. A history seen c times is interpolated with its backoff history using
    a prior weight of `novelty * c ** growth`. This is Witten-Bell smoothing with the number of distinct successors
    estimated by Heaps' law, so each probability requires only the counts of its own n-grams.
    """

    additive: float = 0.1
    novelty: float = 6.0
    growth: float = 0.75

    def unigram(
        self, counts: np.ndarray, num_tokens: int, vocab_size: int
    ) -> np.ndarray:
        """Return smoothed unigram probabilities, given the training token count and vocabulary size."""
        return (counts + self.additive) / (
            num_tokens + self.additive * (vocab_size + 1)
        )

    def backoff(self, history_counts: np.ndarray) -> np.ndarray:
        """Return each history's backoff weight, the probability mass assigned to the lower-order model."""
        prior = self.novelty * np.maximum(history_counts, 1) ** self.growth
        return prior / (history_counts + prior)


@dataclass(frozen=True)
class NgramAutomaton:
    """The states and arcs reachable by one token stream. `arcs` is sorted and encoded as state * 2 ** 32 + token."""

    order: int
    arcs: np.ndarray
    weights: np.ndarray
    targets: np.ndarray
    failure_targets: np.ndarray
    failure_weights: np.ndarray

    @classmethod
    def compile(
        cls,
        tables: Sequence[NgramTable],
        counts: Sequence[np.ndarray],
        unigram_probs: np.ndarray,
        smoothing: Smoothing,
    ) -> Self:
        """Build the automaton from a stream's n-grams, their corpus-wide `counts` and the unigram probabilities."""
        # State and arc offsets per n-gram order. N-grams of all but the highest order become states.
        state_offsets = (
            ROOT + 1 + sizes_to_offsets([len(table.token) for table in tables])
        )
        arc_offsets = sizes_to_offsets(
            [len(unigram_probs), *map(np.count_nonzero, counts[1:])]
        )
        arcs, weights, targets = (
            np.empty(arc_offsets[-1], dtype) for dtype in (np.int64, float, np.int32)
        )
        failure_targets = np.full(state_offsets[-2], ROOT, np.int32)
        failure_weights = np.zeros(state_offsets[-2])

        probs, token_ids = unigram_probs, tables[0].token
        target = np.where(
            (counts[0] > 0) & (len(tables) > 1), state_offsets[0] + token_ids, ROOT
        ).astype(np.int32)
        arcs[token_ids], weights[token_ids], targets[token_ids] = (
            token_ids,
            np.log10(probs),
            target,
        )
        for n, (histories, table) in enumerate(zip(tables, tables[1:])):
            backoff = smoothing.backoff(counts[n])
            seen = counts[n + 1] > 0
            state_slice = slice(*state_offsets[n : n + 2])
            arc_slice = slice(*arc_offsets[n + 1 : n + 3])
            failure_targets[state_slice] = histories.suffix + (
                state_offsets[n - 1] if n else ROOT
            )
            np.log10(backoff, out=failure_weights[state_slice])

            probs = probs[table.suffix] * backoff[table.prefix]
            probs += ((1 - backoff) / np.maximum(counts[n], 1))[table.prefix] * counts[
                n + 1
            ]
            target = target[table.suffix]
            if n + 2 < len(tables):
                extended = seen & (table.token != END)
                target[extended] = state_offsets[n + 1] + np.flatnonzero(extended)
            arcs[arc_slice] = (
                state_offsets[n] + table.prefix[seen]
            ) << 32 | table.token[seen]
            np.log10(probs[seen], out=weights[arc_slice])
            targets[arc_slice] = target[seen]
        return cls(
            len(tables), arcs, weights, targets, failure_targets, failure_weights
        )

    def step(
        self, states: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one token per state, backing off until an arc matches. Return next states and log10 probabilities."""
        # Look up arcs in sorted order for CPU cache locality.
        states, log_probs, pending = (
            states.copy(),
            np.zeros(len(states)),
            packed_argsort(states << 32 | tokens),
        )
        while len(pending):
            arc_keys = states[pending] << 32 | tokens[pending]
            arc = np.minimum(np.searchsorted(self.arcs, arc_keys), len(self.arcs) - 1)
            found = self.arcs[arc] == arc_keys
            source_states = states[pending]
            log_probs[pending] += np.where(
                found, self.weights[arc], self.failure_weights[source_states]
            )
            states[pending] = np.where(
                found, self.targets[arc], self.failure_targets[source_states]
            )
            pending = pending[~found]
        return states, log_probs

    def read(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token in the stream, given the preceding tokens.

        The stream is split into lanes that are scored in lockstep. A state depends only on the last `order - 1`
        tokens, so starting each lane that many tokens early yields the same states as a sequential scan.
        """
        starts = np.arange(0, len(tokens), LANE_TOKENS)
        states = np.full(len(starts), ROOT, np.int64)
        log_probs = np.zeros((len(starts), LANE_TOKENS))
        for offset in range(1 - self.order, min(LANE_TOKENS, len(tokens))):
            states, weights = self.step(
                states, tokens.take(starts + offset, mode="wrap")
            )
            if offset >= 0:
                log_probs[:, offset] = weights
        return log_probs.ravel()[: len(tokens)]
