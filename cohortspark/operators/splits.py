"""Stratified splits and folds with exact sizes, without sorting or shuffling the cases.

Each case gets a random sort key, a seeded hash of its key. Within a class, each split is a contiguous range
of sort keys, so only its upper boundary is needed. Sort keys are uniformly distributed, so the k-th of n lies
in a narrow band around k/n; one scan counts the sort keys below that band and ranks only the roughly
7 * sqrt(n) inside it. Split assignment is then a per-row comparison, independent of row order and partitioning.

All functions take cases with a unique `key` and a `label` of 0 or 1.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, expr, lit

from cohortspark.runtime import create_local_dataframe

SEED = 42
SPLITS = ("train", "val", "test")
TEST_SHARE = Fraction(3, 20)
VAL_SHARE = Fraction(3, 20)
TUNING_SHARE = Fraction(1, 5)

# Codes in the `roles` column: whether a case is in a fold's test, tuning or training set.
TESTED, TUNING, FITTING = "T", "V", "F"

_LAST_TICKET = 2**63 - 1
_BAND_WIDTH = 3.5  # By the Dvoretzky-Kiefer-Wolfowitz inequality, P(boundary outside its band) < 1e-10.
_ATTEMPTS = 3

# Split sizes, indexed by class label and then by split.
Parts = Sequence[Sequence[int]]


def count_cases_by_class(cases: DataFrame) -> tuple[int, int]:
    """Return the number of cases with label 0 and with label 1. Raise ValueError for any other label."""
    total, negatives, positives = cases.selectExpr(
        "count(*)", "count_if(label = 0)", "count_if(label = 1)"
    ).first()
    if negatives + positives != total:
        raise ValueError(
            f"{total - negatives - positives:,} cases have a label other than 0 or 1."
        )
    return negatives, positives


def allocate_class_counts(
    class_sizes: Sequence[int], share: Fraction
) -> tuple[int, int]:
    """Return the per-class counts for a stratified sample of size ceil(`share` * total).

    Uses the largest remainder method, breaking ties in favour of class 0.
    """
    if not 0 <= share <= 1:
        raise ValueError(f"A share must lie between 0 and 1, not {share}.")
    total = sum(class_sizes)
    if total == 0:
        return 0, 0
    sample_size = math.ceil(share * total)
    negatives = math.floor(
        Fraction(sample_size * class_sizes[0], total) + Fraction(1, 2)
    )
    return negatives, sample_size - negatives


def stratified_holdout(
    cases: DataFrame, key: str, share: Fraction = TUNING_SHARE, seed: int = SEED
) -> DataFrame:
    """Add `held_out`, which flags a stratified sample of exactly `share` of the cases, rounded up."""
    boundaries = _draw(
        cases.withColumn("_draw", lit(0)),
        key,
        "holdout",
        seed,
        [_holdout_split_sizes(count_cases_by_class(cases), share)],
    )
    return cases.withColumn("held_out", expr(f"{boundaries.part('0')} = 0"))


def train_val_test_split(
    cases: DataFrame,
    key: str,
    val: Fraction = VAL_SHARE,
    test: Fraction = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Add `split`, sampling test first and validation from the remainder. Both fractions are relative to all cases."""
    class_sizes = count_cases_by_class(cases)
    test_sizes = allocate_class_counts(class_sizes, test)
    val_train_sizes = _holdout_split_sizes(
        [size - n_test for size, n_test in zip(class_sizes, test_sizes)],
        val / (1 - test),
    )
    split_sizes = [
        [n_test, *other_sizes]
        for n_test, other_sizes in zip(test_sizes, val_train_sizes)
    ]
    boundaries = _draw(
        cases.withColumn("_draw", lit(0)), key, "split", seed, [split_sizes]
    )
    return cases.withColumn(
        "split", expr(f"array('test', 'val', 'train')[{boundaries.part('0')}]")
    )


def split_summary(cases: DataFrame, count: str | None = None) -> DataFrame:
    """Return the size, positive (death) count and positive rate of all three splits, including empty ones."""
    weight = count or "1L"
    counts_sql = ", ".join(
        f"struct('{name}' AS split, coalesce(sum(IF(split = '{name}', {weight}, 0)), 0) AS n, "
        f"coalesce(sum(IF(split = '{name}', {weight} * label, 0)), 0) AS positives)"
        for name in SPLITS
    )
    summary_df = cases.selectExpr(f"array({counts_sql}) AS tallies").selectExpr(
        "inline(tallies)"
    )
    return summary_df.withColumn("pos_frac", expr("try_divide(positives, n)"))


def repeated_stratified_kfold(
    cases: DataFrame,
    key: str,
    folds: int = 5,
    repeats: int = 5,
    seed: int = SEED,
    tuning: Fraction | None = None,
) -> DataFrame:
    """Return one row per case and `repeat_no`, with the case's test fold in `fold_no`.

    Fold sizes differ by at most 1, per class and in total. If `tuning` is set, each fold also holds out that
    fraction of its training cases using its own seed, and `roles` contains one role code per fold.
    """
    if folds < 2 or repeats < 1:
        raise ValueError("Cross-validation needs at least two folds and one repeat.")
    class_sizes = count_cases_by_class(cases)
    # Allocate class 0 and then class 1 round-robin, so that their remainders are spread evenly across folds.
    class_indices = [range(class_sizes[0]), range(class_sizes[0], sum(class_sizes))]
    fold_sizes = [
        [len(indices[(fold - indices.start) % folds :: folds]) for fold in range(folds)]
        for indices in class_indices
    ]
    repeated_df = cases.withColumn("repeat_no", explode(lit(list(range(repeats)))))
    boundaries = _draw(
        repeated_df.withColumn("_draw", col("repeat_no")),
        key,
        "folds",
        seed,
        [fold_sizes] * repeats,
    )
    folds_df = repeated_df.withColumn("fold_no", expr(boundaries.part("repeat_no")))
    return (
        folds_df
        if tuning is None
        else _with_fold_roles(folds_df, key, fold_sizes, repeats, tuning, seed)
    )


def _with_fold_roles(
    folds_df: DataFrame,
    key: str,
    fold_sizes: Parts,
    repeats: int,
    share: Fraction,
    seed: int,
) -> DataFrame:
    folds = len(fold_sizes[0])
    split_sizes = [
        _holdout_split_sizes([sum(sizes) - sizes[fold] for sizes in fold_sizes], share)
        for fold in range(folds)
    ]
    draw_ids_sql = ", ".join(
        f"repeat_no * {folds} + (fold_no + {offset}) % {folds}"
        for offset in range(1, folds)
    )
    train_df = folds_df.withColumn("_draw", expr(f"explode(array({draw_ids_sql}))"))
    boundaries = _draw(train_df, key, "tuning", seed, split_sizes * repeats)
    roles_sql = ", ".join(
        f"CASE WHEN fold_no = {fold} THEN '{TESTED}' "
        f"WHEN {boundaries.part(f'repeat_no * {folds} + {fold}')} = 0 THEN '{TUNING}' ELSE '{FITTING}' END"
        for fold in range(folds)
    )
    return folds_df.withColumn("roles", expr(f"concat({roles_sql})"))


def _holdout_split_sizes(class_sizes: Sequence[int], share: Fraction) -> Parts:
    return [
        [n_holdout, size - n_holdout]
        for size, n_holdout in zip(
            class_sizes, allocate_class_counts(class_sizes, share)
        )
    ]


@dataclass(frozen=True)
class _RandomSortKeys:
    """Hash-based sort keys that give an independent pseudo-random ordering for each draw ID."""

    key: str
    salt: str
    seed: int

    def sql(self, draw_id_sql: str) -> str:
        return f"shiftrightunsigned(xxhash64('{self.salt}', {self.seed}L + {draw_id_sql}, `{self.key}`), 1)"


@dataclass(frozen=True)
class _SplitBoundaries:
    """Random sort keys and the inclusive upper boundary of every split but the last, by draw ID and label."""

    tickets: _RandomSortKeys
    cuts: list[list[list[int]]]

    def part(self, draw_id_sql: str) -> str:
        """Return a SQL expression for a row's split index, given a SQL expression for the draw ID."""
        comparisons = []
        for index in range(len(self.cuts[0][0])):
            boundaries_sql = ", ".join(
                f"{bounds[index]}L"
                for bounds_by_label in self.cuts
                for bounds in bounds_by_label
            )
            comparisons.append(
                f"int({self.tickets.sql(draw_id_sql)} > array({boundaries_sql})[2 * ({draw_id_sql}) + label])"
            )
        return f"({' + '.join(comparisons)})"


def _draw(
    df: DataFrame, key: str, salt_prefix: str, seed: int, sizes_by_draw: Sequence[Parts]
) -> _SplitBoundaries:
    """Find the boundaries that divide `df` into splits of the given sizes. Column `_draw` indexes `sizes_by_draw`."""
    boundary_ranks = [
        [list(accumulate(sizes[:-1])) for sizes in split_sizes]
        for split_sizes in sizes_by_draw
    ]
    targets = {
        (draw_id, label, rank): sum(split_sizes[label])
        for draw_id, split_sizes in enumerate(sizes_by_draw)
        for label in (0, 1)
        for rank in boundary_ranks[draw_id][label]
        if rank > 0
    }
    # Retry with a new salt in the rare case that a boundary falls outside its band or on a hash collision.
    for attempt in range(_ATTEMPTS):
        sort_keys = _RandomSortKeys(key, f"{salt_prefix}-{attempt}", seed)
        boundary_keys = _sort_keys_at_ranks(
            df.selectExpr("_draw", "label", f"{sort_keys.sql('_draw')} AS ticket"),
            targets,
        )
        if len(boundary_keys) == len(targets):
            boundaries = [
                [
                    [boundary_keys.get((draw_id, label, rank), -1) for rank in ranks]
                    for label, ranks in enumerate(ranks_by_label)
                ]
                for draw_id, ranks_by_label in enumerate(boundary_ranks)
            ]
            return _SplitBoundaries(sort_keys, boundaries)
    raise ValueError(f"Cannot split the cases exactly; {key} must be unique.")


def _sort_keys_at_ranks(
    sort_keys_df: DataFrame, targets: dict[tuple[int, int, int], int]
) -> dict[tuple[int, int, int], int]:
    """Return the sort key at each (draw ID, label, rank). `targets` maps each to its draw and class's row count."""
    bands = []
    for (draw_id, label, rank), size in targets.items():
        margin = _BAND_WIDTH / math.sqrt(size)
        low, high = (
            int((rank / size + sign * margin) * _LAST_TICKET) for sign in (-1, 1)
        )
        bands.append((draw_id, label, rank, max(low, -1), min(high, _LAST_TICKET)))
    band_keys = ["_draw", "label", "rank"]
    # The broadcast table and the collected result have one row per target boundary, regardless of input size.
    bands_df = create_local_dataframe(
        sort_keys_df.sparkSession,
        bands,
        "_draw int, label int, rank long, low long, high long",
    )
    matches_df = (
        sort_keys_df.join(broadcast(bands_df), ["_draw", "label"])
        .filter("ticket <= high")
        .groupBy(*band_keys, "low", expr("greatest(ticket, low) AS ticket"))
        .count()
        .withColumn(
            "reached",
            F.sum("count").over(Window.partitionBy(*band_keys).orderBy("ticket")),
        )
        .filter("reached = rank AND ticket > low")
        .select(*band_keys, "ticket")
    )
    return {
        (draw_id, label, rank): sort_key
        for draw_id, label, rank, sort_key in matches_df.collect()
    }
