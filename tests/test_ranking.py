import random
import statistics
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr

from cohortspark.operators.metrics import compute_classification_metrics
from cohortspark.operators.ranking import (
    RangeBoundaries,
    compute_weighted_medians,
    with_row_numbers,
)
from cohortspark.runtime import create_local_dataframe


@pytest.mark.parametrize("descending", [False, True])
def test_running_totals_cross_range_boundaries(spark, tiny_ranges, descending):
    rng = random.Random(1)
    group_sizes = {"hot": 200, None: 60, "single": 1, "small": 3}
    rows = [
        (group, key, rng.randrange(5))
        for group, size in group_sizes.items()
        for key in rng.sample(range(999), size)
    ]
    df = create_local_dataframe(spark, rows, "group string, key int, amount long")
    boundaries = RangeBoundaries.sample(df, ["group"], "key")
    assert boundaries.most_cuts > 10

    expected = set()
    for group in group_sizes:
        group_rows = sorted(
            (row for row in rows if row[0] == group), reverse=descending
        )
        running_totals = list(accumulate(amount for *_, amount in group_rows))
        expected |= {
            (*row, total, running_totals[-1])
            for row, total in zip(group_rows, running_totals)
        }
    assert (
        set(map(tuple, boundaries.running_totals(df, ["amount"], descending).collect()))
        == expected
    )


def test_range_partitioning_splits_skewed_group_with_narrow_value_range(spark):
    df = spark.range(90_000).selectExpr(
        "IF(id % 3 = 0, -1, id % 1000) AS group", "0.5 + id * 1e-14 AS score"
    )
    counts_df = (
        RangeBoundaries.sample(df, ["group"], "score", per_core=8)
        .assign(df)
        .groupBy("group", "_range")
        .count()
    )
    assert counts_df.agg(F.max("count")).first()[0] < 12_000
    assert counts_df.filter("group >= 0 AND _range IS NOT NULL").isEmpty()


@pytest.mark.parametrize("by", [[], ["group"]])
def test_query_plan_stays_small_with_many_range_boundaries(spark, tiny_ranges, by):
    df = spark.range(70_000).selectExpr("0 AS group", "id")
    numbered_df = with_row_numbers(df, by, -col("id"), "number")
    assert numbered_df.agg(count_if(expr("number != 69999 - id"))).first()[0] == 0
    assert len(numbered_df._jdf.queryExecution().optimizedPlan().toString()) < 20_000


@pytest.mark.parametrize("cut", [False, True])
def test_weighted_medians(spark, request, cut):
    if cut:
        request.getfixturevalue("tiny_ranges")
    rng = random.Random(2)
    groups = {
        "even": [(1.0, 1), (2.0, 1), (3.0, 1), (10.0, 1)],
        "single": [(-4.0, 1)],
        "constant": [(7.5, 1)] * 50,
        "two blocks": [(1.0, 1)] * 40 + [(9.0, 1)] * 40,
        "heavy": [(1.0, 1), (2.0, 1), (3.0, 100)],
        **{
            f"random {size}": [(rng.random(), rng.randint(1, 3)) for _ in range(size)]
            for size in range(60, 66)
        },
    }
    rows = [(group, *entry) for group, entries in groups.items() for entry in entries]
    actual = compute_weighted_medians(
        create_local_dataframe(spark, rows, "group string, value double, cases long"),
        ["group"],
    ).collect()
    assert {row.group: row.median for row in actual} == {
        group: statistics.median(
            value for value, weight in entries for _ in range(weight)
        )
        for group, entries in groups.items()
    }


@pytest.mark.parametrize(("size", "scans"), [(10, 2), (300_000, 3)])
def test_scan_counts_for_boundary_sampling_and_metrics(spark, size, scans):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    scores_df = spark.range(size).selectExpr(
        "id % 2 AS model", "int(id % 3 = 0) AS label", f"id / {size} AS score"
    )
    scores_df = scores_df.mapInArrow(count_rows, scores_df.schema)
    assert (
        RangeBoundaries.sample(scores_df, ["model"], "score").most_cuts > 0,
        rows_read.value,
    ) == (size > 10, size)
    compute_classification_metrics(scores_df, ["model"]).collect()
    assert rows_read.value == size + scans * size
