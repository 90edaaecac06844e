from collections import Counter, defaultdict

import duckdb
import pyarrow as pa
import pytest

from cohortspark.llm import queries
from cohortspark.llm.exact_dedup import (
    HashIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
    grow_directory,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_preserves_conflicting_columns,
    counted,
    documents,
)
from tests.support import assert_same_rows


def brute_force(rows: list[tuple]) -> Counter:
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in rows:
        ids_by_text[text or ""].append(doc_id)
    expected = Counter()
    for doc_ids in ids_by_text.values():
        doc_ids.sort(key=lambda doc_id: (doc_id is not None, doc_id or 0), reverse=True)
        expected.update(
            (doc_id, doc_ids[0], len(doc_ids), rank == 0)
            for rank, doc_id in enumerate(doc_ids)
        )
    return expected


def test_directory_doubles_only_when_buckets_exceed_capacity():
    assert grow_directory([1, 1, 1, 1], capacity=4) == [0]
    assert grow_directory([1, 1, 1, 1], capacity=2) == [1, 1]
    assert grow_directory([0, 1, 0, 1, 9, 2, 1, 1], capacity=2) == [
        1,
        1,
        1,
        1,
        3,
        3,
        2,
        2,
    ]


def test_duplicate_groups_match_brute_force_on_edge_cases(odd_docs):
    expected = brute_force(EDGE_CASE_ROWS)
    deduped_df = drop_exact_duplicates(odd_docs)
    assert counted(find_exact_duplicates(odd_docs)) == expected
    assert counted(deduped_df, "doc_id") == Counter(
        (doc_id,) for doc_id, _, _, keep in expected.elements() if keep
    )
    assert_preserves_conflicting_columns(deduped_df, odd_docs)


@pytest.mark.parametrize("key_bits", [2, 7, 64])
def test_hash_collisions_and_bucket_overflow_do_not_affect_groups(
    spark, tmp_path, key_bits
):
    rows = [
        (doc_id, "Same" if doc_id % 3 else f"text {doc_id % 330}")
        for doc_id in range(900)
    ]
    rows += [(899, "Same"), (None, "Same"), (900, "same"), (901, "Same ")]
    docs = documents(spark, rows)
    HashIndex.build(docs, folder=f"{tmp_path}/index", bucket_rows=10, key_bits=key_bits)
    index = HashIndex.open(spark, f"{tmp_path}/index")

    assert max(row.pages for row in index.overflowing().collect()) > 60
    assert counted(find_exact_duplicates(docs, index=index)) == brute_force(rows)
    assert counted(drop_exact_duplicates(docs, index=index), "text") == Counter(
        {(text,) for _, text in rows}
    )


def test_buckets_are_key_ranges_within_capacity(spark):
    index = HashIndex.build(
        documents(spark, [(doc_id, str(doc_id)) for doc_id in range(2_000)]),
        bucket_rows=40,
    )
    buckets = (
        index.buckets.toPandas()
        .assign(key=lambda df: df.key.astype("uint64"))
        .sort_values("key")
    )
    assert index.directory.count() == 2**index.depth >= 64
    assert (
        buckets.bucket.is_monotonic_increasing
        and buckets.groupby("bucket").copies.sum().max() <= 40
    )


def test_empty_input_returns_no_rows(no_docs):
    assert (
        find_exact_duplicates(no_docs).collect()
        == drop_exact_duplicates(no_docs).collect()
        == []
    )


def test_query_matches_reference_sql(spark, tables):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{tables}/documents.parquet").create_view("documents")
        assert_same_rows(
            queries.exact_duplicates(spark, tables),
            pa.table(conn.sql(queries.EXACT_DUPLICATES_SQL)),
        )
