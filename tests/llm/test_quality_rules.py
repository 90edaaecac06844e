import random
from collections import Counter

import pyarrow as pa
import pytest

from cohortspark.llm import queries
from cohortspark.llm.quality_rules import (
    QualityRules,
    drop_low_quality,
    with_quality_metrics,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_preserves_conflicting_columns,
    counted,
    generate_text,
    split_words,
)

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def repeated_words(words: list[str], n: int) -> list[str]:
    ngrams = [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]
    counts = Counter(ngrams)
    covered = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(n)
    }
    return [words[i] for i in covered]


def brute_force(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    n_repeats, n_symbols = len(repeated_words(words, 8)), sum(
        char in "#*$%&|<>" for char in text or ""
    )
    failed = len(words) < 20 or 100 * n_repeats > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeats,
        failed,
    )


def test_ngram_coverage_matches_brute_force_for_all_sizes():
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a ", "é#\n", "a\t"], k=rng.randrange(90)))
        for _ in range(400)
    ]
    metrics = QualityRules().measure(pa.array(texts))
    assert list(zip(*(metrics[name] for name in COUNT_COLUMNS))) == list(
        map(brute_force, texts)
    )
    for n in QualityRules().max_ngram_coverage:
        covered_chars = [
            len("".join(repeated_words(split_words(text), n))) for text in texts
        ]
        assert metrics[f"ngram_coverage_{n}"] * metrics["word_chars"] == pytest.approx(
            covered_chars
        )


@pytest.mark.parametrize(
    ("text", "base_failed", "kept"),
    [
        (generate_text(0, 20), False, True),
        (generate_text(0, 19), True, False),
        (
            f"{generate_text(0, 15)} {generate_text(1, 70)} {generate_text(0, 15)}".replace(
                "\n", " "
            ),
            False,
            None,
        ),
        (
            f"{generate_text(0, 15)} {generate_text(1, 69)} {generate_text(0, 15)}".replace(
                "\n", " "
            ),
            True,
            False,
        ),
        (" ".join(f"click here for more {n}" for n in range(30)), False, False),
        ("\n".join(f"Advertisement\nitem{n} of{n}" for n in range(30)), False, False),
        (" | ".join(split_words(generate_text(0, 50))), False, False),
    ],
)
def test_each_rule_rejects_violating_text(text, base_failed, kept):
    metrics = QualityRules().measure(pa.array([text]))
    assert metrics["base_failed"][0] == base_failed
    assert kept is None or metrics["kept"][0] == kept


def test_edge_case_rows_are_measured_independently(odd_docs):
    metrics_df = with_quality_metrics(odd_docs)
    filtered_df = drop_low_quality(odd_docs)
    assert counted(metrics_df, "doc_id", *COUNT_COLUMNS) == Counter(
        (doc_id, *brute_force(text)) for doc_id, text, _ in EDGE_CASE_ROWS
    )
    assert counted(filtered_df, "doc_id", "text", "source") == Counter(
        row for row in EDGE_CASE_ROWS if not brute_force(row[1])[-1]
    )
    assert_preserves_conflicting_columns(filtered_df, odd_docs)


def test_empty_input_returns_no_rows(no_docs):
    assert (
        with_quality_metrics(no_docs).collect()
        == drop_low_quality(no_docs).collect()
        == []
    )


def test_query_measures_all_documents_with_single_udf(spark, tables, texts):
    result = queries.quality_measures(spark, tables)
    assert counted(result, "doc_id", *COUNT_COLUMNS) == Counter(
        (doc_id, *brute_force(text)) for doc_id, text in texts.items()
    )
    assert (
        result._jdf.queryExecution().optimizedPlan().toString().count("measure_batch")
        == 1
    )

    labelled = (
        result.join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id")
        .where("NOT base_failed")
        .toPandas()
    )
    assert (labelled.kept == (labelled.quality == 1)).mean() > 0.99
