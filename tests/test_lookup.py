import pytest

from cohortspark.operators import lookup
from cohortspark.operators.lookup import LookupTable
from cohortspark.runtime import create_local_dataframe

KEYS = ["hot"] * 50 + [None] * 5 + [f"cold-{i}" for i in range(20)] + ["absent"]


@pytest.fixture
def rows(spark):
    return create_local_dataframe(spark, enumerate(KEYS), "id int, key string")


@pytest.fixture
def table(rows):
    return (
        rows.filter("key IS DISTINCT FROM 'absent'")
        .groupBy("key")
        .count()
        .selectExpr("*", "count AS uses")
    )


@pytest.mark.parametrize("limit", [1, 60, 2**20])
@pytest.mark.parametrize("how", ["left", "inner"])
def test_join_result_is_independent_of_broadcast_threshold(
    rows, table, monkeypatch, limit, how
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", limit)
    expected = [
        (row_id, key, None if key == "absent" else KEYS.count(key))
        for row_id, key in enumerate(KEYS)
    ]
    joined_df = LookupTable.store(table, ["key"]).attach_to(rows, how)
    assert sorted(map(tuple, joined_df.collect())) == (
        expected if how == "left" else expected[:-1]
    )


def test_large_table_broadcasts_only_hot_keys(table, monkeypatch):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 60)
    assert [row.key for row in LookupTable.store(table, ["key"]).hot.collect()] == [
        "hot"
    ]


def test_empty_lookup_table_leaves_all_rows_unmatched(rows, table):
    assert LookupTable.store(table.filter("uses < 0"), ["key"]).attach_to(rows).filter(
        "count IS NULL"
    ).count() == len(KEYS)
