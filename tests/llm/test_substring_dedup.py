from __future__ import annotations

import random

import pytest

from loanstrata.llm.substring_dedup import remove_duplicate_passages
from tests.llm import brute_force
from tests.llm.corpora import documents, edge_case_rows, prose, text
from tests.support.compare import assert_rows_equal


def assert_matches_brute_force(cleaned, rows, size):
    expected = []
    for (doc_id, body), remaining_words in zip(
        rows, brute_force.remove_duplicate_windows([body for _, body in rows], size)
    ):
        n_words = len(brute_force.split_words(body))
        expected.append(
            (doc_id, n_words, n_words - len(remaining_words), text(remaining_words))
        )
    assert_rows_equal(
        [
            (r.doc_id, r.n_words, r.n_removed, text(brute_force.split_words(r.text)))
            for r in cleaned
        ],
        expected,
    )


def test_removes_35_word_duplicates_and_preserves_other_text(spark):
    long_passage = prose("long", 35)
    short_passage = prose("short", 34)
    repeated_passage = prose("twice", 80)
    rows = [
        (1, f" Keep\tthis\n{text(long_passage)}\n\nand  this. "),
        (2, "\n".join(["start", *long_passage]) + "\n"),
        (3, text(["a"], short_passage, ["b"]) + "\r\n"),
        (4, text(["c"], short_passage, ["d"])),
        (5, text(repeated_passage, ["between"], repeated_passage)),
        (6, "la " * 36),
        (7, "lo " * 35),
        *edge_case_rows(),
    ]
    cleaned = remove_duplicate_passages(documents(spark, rows)).collect()
    assert_matches_brute_force(cleaned, rows, 35)
    by_id = {row.doc_id: row for row in cleaned}
    assert [by_id[doc_id].text for doc_id in (1, 2, 3, 9001)] == [
        " Keep\tthis\nand  this. ",
        "start",
        rows[2][1],
        None,
    ]
    assert by_id[5].removed_spans == [(0, 80), (81, 161)]
    assert {(row.key, row["a.b"]) for row in cleaned} == {("x", "x")}


@pytest.mark.parametrize(
    ("size", "anchor", "group_size"), [(12, 3, 4), (11, 11, 1), (13, 1, 4096)]
)
def test_two_word_vocabulary_with_split_seed_groups_matches_brute_force(
    large_scale_spark, size, anchor, group_size
):
    rng = random.Random(size)
    rows = [
        (doc_id, text(rng.choices(["x", "y"], k=rng.randint(0, 40))))
        for doc_id in range(70)
    ]
    cleaned = remove_duplicate_passages(
        documents(large_scale_spark, rows), size, anchor, group_size
    ).collect()
    assert (
        0 < sum(row.n_removed for row in cleaned) < sum(row.n_words for row in cleaned)
    )
    assert_matches_brute_force(cleaned, rows, size)


def test_empty_input_returns_empty_result(spark):
    assert remove_duplicate_passages(documents(spark, [])).collect() == []
