"""Filter out repetitive documents, measuring repetition with rolling hashes of word n-grams."""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cohortspark.llm.batches import (
    ODD_MULTIPLIER,
    as_bytes,
    text_metrics_struct,
    sizes_to_offsets,
    owners,
    splitmix64,
    split_words,
    with_text_metrics,
)
from cohortspark.llm.frames import spread

# Characters that indicate menus, tables and markup rather than prose.
SYMBOLS = b"#*$%&|<>"


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds that a document must meet. A value exactly at a threshold passes.

    The base rules require at least `min_words` words, with at most `max_repeat_percent` percent of them in repeated
    windows of `repeat_window` words. In addition, `max_ngram_coverage` limits the fraction of word characters in
    repeated n-grams for each n, `max_line_coverage` limits the fraction in lines that duplicate an earlier line, and
    `max_symbols_per_word` limits markup. Coverage includes an n-gram's first occurrence, so these thresholds are
    higher than is typical for filters that count only later occurrences.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_ngram_coverage: Mapping[int, float] = field(
        default_factory=lambda: {4: 0.6, 6: 0.45, 8: 0.35, 10: 0.3}
    )
    max_line_coverage: float = 0.2
    max_symbols_per_word: float = 0.2

    @property
    def schema(self) -> str:
        """The DDL schema of the columns returned by `measure`."""
        count_fields = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
        coverage_fields = "".join(
            f"ngram_coverage_{n} double, " for n in sorted(self.max_ngram_coverage)
        )
        return f"{count_fields}, base_failed boolean, kept boolean, {coverage_fields}line_coverage double"

    def measure(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Compute quality metrics and pass/fail flags for a batch of texts."""
        words, doc_offsets = split_words(texts)
        char_offsets = sizes_to_offsets(pc.utf8_length(words).to_numpy())
        n_words = np.diff(doc_offsets)
        word_chars = np.diff(char_offsets[doc_offsets])
        n_symbols, n_dup_lines, dup_line_chars = np.array(
            [_count_symbols_and_duplicate_lines(text) for text in as_bytes(texts)]
        ).T
        metrics = {
            "n_words": n_words,
            "word_chars": word_chars,
            "n_symbols": n_symbols,
            "n_dup_lines": n_dup_lines,
        }
        metrics["line_coverage"] = dup_line_chars / np.maximum(word_chars, 1)
        passed = (metrics["line_coverage"] <= self.max_line_coverage) & (
            n_symbols <= self.max_symbols_per_word * n_words
        )

        word_ids = words.dictionary_encode().indices.to_numpy()
        for n, starts in find_repeated_ngrams(
            word_ids, doc_offsets, {self.repeat_window, *self.max_ngram_coverage}
        ):
            # Truncate each n-gram at the start of the next to avoid double-counting overlaps.
            stops = np.minimum(starts + n, np.append(starts[1:], len(words)))
            ngram_offsets = np.searchsorted(starts, doc_offsets)
            if n == self.repeat_window:
                metrics["n_repeat_words"] = np.diff(
                    sizes_to_offsets(stops - starts)[ngram_offsets]
                )
            if n in self.max_ngram_coverage:
                covered_chars = np.diff(
                    sizes_to_offsets(char_offsets[stops] - char_offsets[starts])[
                        ngram_offsets
                    ]
                )
                metrics[f"ngram_coverage_{n}"] = covered_chars / np.maximum(
                    word_chars, 1
                )
                passed &= metrics[f"ngram_coverage_{n}"] <= self.max_ngram_coverage[n]

        base_failed = (n_words < self.min_words) | (
            100 * metrics["n_repeat_words"] > self.max_repeat_percent * n_words
        )
        return metrics | {"base_failed": base_failed, "kept": passed & ~base_failed}


def with_quality_metrics(
    docs: DataFrame, rules: QualityRules = QualityRules(), text_col: str = "text"
) -> DataFrame:
    """Add quality metrics for each full text, plus the `base_failed` and `kept` flags; see `QualityRules`.

    The counts are `n_words`, `word_chars` (code points), `n_symbols`, `n_dup_lines` (non-blank lines that duplicate
    an earlier line) and `n_repeat_words`. The fractions are `ngram_coverage_<n>` and `line_coverage`.

    Rows are evaluated independently, so duplicates are kept and other columns have no effect. A null or empty text
    has 0 for every metric and fails the minimum word count. Existing columns with the output names are replaced.
    """
    return with_text_metrics(docs, text_col, rules.measure, rules.schema)


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), text_col: str = "text"
) -> DataFrame:
    """Return the rows that `with_quality_metrics` flags as `kept`, with all columns unchanged."""
    return spread(docs).filter(
        text_metrics_struct(docs.sparkSession, text_col, rules.measure, "kept boolean")[
            "kept"
        ]
    )


def find_repeated_ngrams(
    word_ids: np.ndarray, doc_offsets: np.ndarray, lengths: Iterable[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each length in ascending order with the start positions of n-grams repeated within their document.

    Polynomial prefix sums give any window's rolling hash in one subtraction. Windows with equal hashes are then
    compared word by word. A longer n-gram can repeat only where a shorter one does, so later lengths are cheap.
    """
    doc_index = owners(doc_offsets)
    powers = np.cumprod(np.full(len(word_ids), ODD_MULTIPLIER))
    prefix_sums = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(splitmix64(word_ids) * powers)]
    )
    starts = np.arange(len(word_ids))
    for n in sorted(lengths):
        starts = starts[starts + n <= doc_offsets[1:][doc_index[starts]]]
        hashes = (prefix_sums[starts + n] - prefix_sums[starts]) * powers[::-1][
            starts
        ] + doc_index[starts].astype(np.uint64)
        hash_order = np.argsort(hashes)
        ties = np.flatnonzero(np.diff(hashes[hash_order]) == 0)
        left_starts = starts[hash_order[ties]]
        right_starts = starts[hash_order[ties + 1]]
        is_match = doc_index[left_starts] == doc_index[right_starts]
        for offset in range(n):
            is_match &= (
                word_ids[left_starts + offset] == word_ids[right_starts + offset]
            )
        is_repeated = np.zeros(len(word_ids), bool)
        is_repeated[left_starts[is_match]] = is_repeated[right_starts[is_match]] = True
        starts = np.flatnonzero(is_repeated)
        yield n, starts


def _count_symbols_and_duplicate_lines(text: bytes) -> tuple[int, int, int]:
    """Count symbols, non-blank lines that duplicate an earlier line, and word characters in those lines."""
    seen, n_dup_lines, dup_line_chars = set(), 0, 0
    for line in text.split(b"\n"):
        if line in seen and (words := line.split()):
            n_dup_lines += 1
            dup_line_chars += len(b"".join(words).decode(errors="replace"))
        seen.add(line)
    return len(text) - len(text.translate(None, SYMBOLS)), n_dup_lines, dup_line_chars
