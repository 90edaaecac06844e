import random
from collections import Counter

from cohortspark.llm import queries
from cohortspark.llm.line_dedup import (
    MIN_BLOCK_CHARS,
    _find_candidate_documents,
    _find_shared_lines,
    drop_repeated_blocks,
)
from cohortspark.llm.patience import find_common_blocks, patience_diff
from tests.llm.corpus import EDGE_CASE_ROWS, counted, documents, generate_text


def test_patience_diff_anchors_on_unique_lines_and_aligns_gaps():
    assert patience_diff("abcd", "acbd") in (
        [(0, 0), (1, 2), (3, 3)],
        [(0, 0), (2, 1), (3, 3)],
    )
    assert patience_diff("1...x2", "3x...4") == [(4, 1)]
    assert patience_diff("1a2x3a4", "5a6x7a8") == [(1, 1), (3, 3), (5, 5)]
    assert patience_diff("", "abc") == []


def test_common_blocks_are_maximal_and_cover_every_common_line():
    rng = random.Random(0)
    for _ in range(500):
        left, right = (
            "".join(rng.choices("abcdefghij", k=rng.randrange(16))) for _ in range(2)
        )
        covered = set()
        for left_start, right_start, size in find_common_blocks(left, right):
            assert (
                left[left_start : left_start + size]
                == right[right_start : right_start + size]
            )
            assert f"<{left}"[left_start] != f">{right}"[right_start]
            assert f"{left}<"[left_start + size] != f"{right}>"[right_start + size]
            covered.update(range(left_start, left_start + size))
        assert covered == {i for i, line in enumerate(left) if line in right}


def test_removes_duplicate_blocks_from_later_documents_only(spark):
    poem = "roses are red\n\nviolets are blue\nand so on"
    essay = generate_text(0, 36)
    line = generate_text(1, 12)
    rows = [
        (1, f"{poem}\nYes.\n{essay}"),
        (2, f"{line}\n{poem}\nthe end"),
        (3, f"{essay}\nin between\n{poem}\n{poem}"),
        (4, "roses are red\nbut not here\nviolets are blue\nYes."),
        (5, f"{essay}\n{line}"),
    ]
    result = {
        row.doc_id: row
        for row in drop_repeated_blocks(documents(spark, rows[::-1])).collect()
    }

    assert [result[i].text for i in range(1, 6)] == [
        rows[0][1],
        f"{line}\nthe end",
        "in between",
        rows[3][1],
        "",
    ]
    assert list(map(tuple, result[3].removed_blocks)) == [
        (0, 3, 1, 5),
        (4, 4, 1, 0),
        (8, 4, 1, 0),
    ]
    assert list(map(tuple, result[5].removed_blocks)) == [(0, 3, 1, 5), (3, 1, 2, 0)]
    assert [result[i].n_removed_lines for i in range(1, 6)] == [0, 4, 11, 0, 4]


def test_detects_block_whose_lines_first_occur_in_separate_documents(spark):
    lines = ["short line one", "short line two", "short line three"]
    rows = [
        *enumerate(lines),
        (10, "\n".join(["a", *lines])),
        (11, "\n".join([*lines, "b"])),
    ]
    assert counted(
        drop_repeated_blocks(documents(spark, rows)), "doc_id", "text"
    ) == Counter([*rows[:-1], (11, "b")])


def test_removes_all_short_line_blocks_seen_in_earlier_documents(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices("abcdef", k=rng.randrange(1, 20))) for _ in range(150)]
    for row in drop_repeated_blocks(
        documents(spark, list(enumerate(map("\n".join, texts)))), 4
    ).collect():
        text, earlier_text = texts[row.doc_id], " ".join(texts[: row.doc_id])
        removed = {
            i + offset
            for i in range(len(text) - 3)
            if text[i : i + 4] in earlier_text
            for offset in range(4)
        }
        assert row.text == "\n".join(
            line for i, line in enumerate(text) if i not in removed
        )


def test_keeps_boilerplate_in_first_document_only(spark):
    rows = [
        (doc_id, f"own start {doc_id}\n{generate_text(0, 60)}\nown end {doc_id}")
        for doc_id in range(2_000)
    ]
    expected = [
        rows[0],
        *(
            (doc_id, f"own start {doc_id}\nown end {doc_id}")
            for doc_id in range(1, 2_000)
        ),
    ]
    assert counted(
        drop_repeated_blocks(documents(spark, rows)), "doc_id", "text"
    ) == Counter(expected)


def test_frequent_line_does_not_replicate_entire_source_document(spark):
    boilerplate = generate_text(0, 12)
    long_text = generate_text(1, 12_000)
    rows = [
        (doc_id, f"{long_text if doc_id < 2 else doc_id}\n{boilerplate}")
        for doc_id in range(100)
    ]
    shared_df = _find_shared_lines(
        documents(spark, rows).selectExpr("doc_id AS id", "0L AS content", "text"),
        MIN_BLOCK_CHARS,
    )
    line_counts = dict(
        _find_candidate_documents(shared_df, MIN_BLOCK_CHARS)
        .selectExpr("id", "size(lines)")
        .collect()
    )
    assert line_counts.pop(1) == 1_001
    assert len(line_counts) == 98 and all(
        1 <= n_lines < 20 for n_lines in line_counts.values()
    )


def test_returns_all_edge_case_rows(odd_docs):
    expected = [
        (key, "" if key == 8 else text, 17 * (key == 8), "my blocks")
        for key, text, _ in EDGE_CASE_ROWS
    ]
    assert counted(
        drop_repeated_blocks(odd_docs), "doc_id", "text", "n_removed_lines", "blocks"
    ) == Counter(expected)


def test_empty_input_returns_no_rows(no_docs):
    assert drop_repeated_blocks(no_docs).collect() == []


def test_query_deduplicates_long_lines_losslessly(spark, tables, texts):
    result = sorted(queries.line_dedup(spark, tables).collect())
    seen = set()
    assert [row.doc_id for row in result] == sorted(texts)
    for row in result:
        original_lines = texts[row.doc_id].split("\n")
        lines = (
            row.text.split("\n") if row.n_removed_lines < len(original_lines) else []
        )
        assert not any(
            line in seen and len(line.strip()) >= MIN_BLOCK_CHARS for line in lines
        )
        for start, size, source_id, source_start in row.removed_blocks:
            assert source_id < row.doc_id
            lines[start:start] = texts[source_id].split("\n")[
                source_start : source_start + size
            ]
        assert lines == original_lines
        seen.update(original_lines)
