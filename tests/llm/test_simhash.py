import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from cohortspark.llm import queries
from cohortspark.llm.components import EDGE_SCHEMA, connected_components
from cohortspark.llm.gray_index import (
    find_candidate_block_pairs,
    find_hamming_edges,
    find_hamming_pairs,
    with_gray_rank,
)
from cohortspark.llm.simhash import (
    drop_near_duplicates,
    compute_fingerprints,
    find_near_duplicates,
)
from cohortspark.runtime import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_preserves_conflicting_columns,
    counted,
    documents,
    lower,
    generate_text,
    split_words,
)


def compute_simhash(text: str | None, n: int = 3) -> int:
    words = split_words(lower(text))
    shingles = (
        [" ".join(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(values: list[int], max_distance: int) -> dict[int, int]:
    """Map each value to the minimum of its connected component, using all-pairs Hamming distances."""
    roots = {}
    for start in sorted(set(values)):
        stack = [] if start in roots else [start]
        while stack:
            value = stack.pop()
            neighbours = (
                other
                for other in values
                if ((value ^ other) % 2**64).bit_count() <= max_distance
            )
            unvisited = [other for other in neighbours if other not in roots]
            roots |= dict.fromkeys(unvisited, start)
            stack += unvisited
    return roots


def brute_force(rows: list[tuple]) -> list[tuple]:
    fingerprints = [compute_simhash(row[1]) for row in rows]
    roots = find_connected_components(fingerprints, 2)
    component_ids = {}
    for doc_id, value in sorted(
        (row[0], value) for row, value in zip(rows, fingerprints) if row[0] is not None
    ):
        component_ids.setdefault(roots[value], doc_id)
    return [
        (row[0], value, component_ids.get(roots[value]))
        for row, value in zip(rows, fingerprints)
    ]


def clustered_fingerprints(count: int) -> np.ndarray:
    """Generate random fingerprints plus near-duplicate chains made by flipping a few bits of earlier ones."""
    rng = random.Random(0)
    values = [0, 2**63, 2**64 - 1]
    while len(values) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        values.append(
            rng.choice(values) ^ flip_mask
            if rng.random() < 0.6
            else rng.getrandbits(64)
        )
    return np.unique(np.array(values, np.uint64))


@pytest.mark.parametrize("n", [1, 3, 5])
def test_fingerprints_match_reference_implementation(n):
    texts = [text or "" for _, text, _ in EDGE_CASE_ROWS if len(text or "") < 5_000]
    for batch in (texts, texts[:2], texts[3:5]):
        assert compute_fingerprints(pa.array(batch), n).tolist() == [
            compute_simhash(text, n) for text in batch
        ]


def test_neighbours_in_gray_order_differ_in_one_bit(spark):
    values = spark.range(64).selectExpr("shiftleft(id, 58) AS fingerprint")
    ordered = [
        row.fingerprint % 2**64
        for row in with_gray_rank(values).orderBy("rank").collect()
    ]
    assert ordered == [(rank ^ rank >> 1) << 58 for rank in range(64)]


@pytest.mark.parametrize("distance", [0, 2, 5])
def test_hamming_pairs_match_brute_force(distance):
    values = clustered_fingerprints(700)
    for left, right in [
        (values, values),
        (values[:1], values[1:]),
        (values[::2], values[1::2]),
    ]:
        actual = [
            frozenset(pair)
            for batch in find_hamming_pairs(left, right, distance)
            for pair in batch.T.tolist()
        ]
        expected = (
            (a, b)
            for a in left.tolist()
            for b in right.tolist()
            if 0 < (a ^ b).bit_count() <= distance
        )
        assert Counter(actual) == Counter(set(map(frozenset, expected)))


def test_candidate_block_pairs_are_pruned_by_shared_bit_distance(spark):
    gray_expr = "shiftleft(id ^ shiftright(id, 1), 55)"
    masks = [f"{gray_expr} AS ones", f"~{gray_expr} & shiftleft(-1L, 55) AS zeros"]
    blocks = spark.range(512).selectExpr("id AS block", *masks, "x'' AS members")
    assert find_candidate_block_pairs(blocks, 2).count() == 512 + 512 * (9 + 36) // 2


@pytest.mark.parametrize("block_size", [7, 100_000])
def test_hamming_edge_components_match_brute_force_for_any_block_size(
    spark, block_size
):
    values = clustered_fingerprints(1_200).view(np.int64).tolist()
    edges = find_hamming_edges(
        create_local_dataframe(spark, zip(values), "fingerprint long"), 2, block_size
    )
    expected = {
        value: root
        for value, root in find_connected_components(values, 2).items()
        if value != root
    }
    assert dict(connected_components(edges).collect()) == expected


def test_large_components_merge_over_multiple_iterations(spark):
    nodes = random.Random(0).sample(range(-500, 500), 90)
    path, star = nodes[:30], nodes[30:]
    edges = [
        *zip(path, path[1:]),
        *((star[0], node) for node in star),
        (star[1], star[0]),
    ]
    random.Random(1).shuffle(edges)
    actual = connected_components(
        create_local_dataframe(spark, edges, EDGE_SCHEMA), links_per_step=4
    )
    assert counted(actual) == Counter(
        (node, min(component))
        for component in (path, star)
        for node in component
        if node != min(component)
    )


def test_edge_case_components_match_brute_force(odd_docs):
    actual = Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id)
        for row in find_near_duplicates(odd_docs).collect()
    )
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert actual == Counter(brute_force(EDGE_CASE_ROWS))
    expected_ids = [
        1,
        4,
        5,
        7,
        9,
        9,
        None,
        None,
        10,
        11,
        12,
        13,
        14,
        -(2**63),
        2**63 - 1,
    ]
    assert counted(deduplicated_df, "doc_id") == Counter(zip(expected_ids))
    assert_preserves_conflicting_columns(deduplicated_df, odd_docs)


def test_deduplicates_large_cluster_to_one_document_per_component(spark):
    rows = [
        (
            doc_id,
            (
                f"{generate_text(0, 400)} end{doc_id % 150}"
                if doc_id % 3
                else generate_text(doc_id + 1, 40)
            ),
        )
        for doc_id in range(600)
    ]
    expected = {(component,) for _, _, component in brute_force(rows)}
    assert len(expected) < 210
    assert counted(drop_near_duplicates(documents(spark, rows)), "doc_id") == Counter(
        expected
    )


def test_empty_input_returns_no_rows(no_docs):
    assert (
        find_near_duplicates(no_docs).collect()
        == drop_near_duplicates(no_docs).collect()
        == []
    )


def test_query_matches_brute_force(spark, tables, texts):
    expected = Counter(
        (doc_id, f"{value:016x}", component)
        for doc_id, value, component in brute_force(list(texts.items()))
    )
    assert (
        counted(
            queries.near_duplicates(spark, tables),
            "doc_id",
            "fingerprint",
            "component_id",
        )
        == expected
    )
