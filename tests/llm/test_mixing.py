from __future__ import annotations

from collections import Counter

import pytest

from loanstrata.llm.mixing import (
    cyclic_weights,
    named_weights,
    plan_mix,
    repeat_documents,
)
from tests.llm import brute_force
from tests.llm.corpora import documents, edge_case_rows, prose, text

SCHEMA = "doc_id BIGINT, text STRING, source STRING"
N_DOCUMENTS = {
    "hot": 900,
    "Z": 10,
    "a": 150,
    "é": 60,
    "": 200,
    "😀": 100,
    "\uffff": 3,
    None: 120,
}
SOURCES = [source for source, count in N_DOCUMENTS.items() for _ in range(count)]
ROWS = [
    (doc_id, text(prose(doc_id, doc_id % 40)), source)
    for doc_id, source in enumerate(SOURCES)
]
ROWS += [(doc_id, body, "a") for doc_id, body in edge_case_rows()[:-1]] + [
    (9100, None, "wordless")
]


@pytest.fixture(scope="module")
def planned(large_scale_spark):
    return plan_mix(
        documents(large_scale_spark, ROWS, SCHEMA), cyclic_weights([1, 2, 3])
    ).collect()


def test_source_sizes_and_targets_match_brute_force(planned):
    sizes = {source: 0 for _, _, source in ROWS}
    for _, body, source in ROWS:
        sizes[source] += len(brute_force.split_words(body))
    assert len(planned) == len(ROWS)
    assert {row.source: row.source_size for row in planned} == sizes
    assert {row.source: row.target for row in planned} == pytest.approx(
        brute_force.mix_targets(sizes)
    )


def test_each_source_is_within_half_a_document_of_its_target(planned):
    for source in N_DOCUMENTS:
        rows = [row for row in planned if row.source == source]
        assert abs(sum(row.size * row.copies for row in rows) - rows[0].target) <= 60.5
        assert max(row.copies for row in rows) - min(row.copies for row in rows) <= 1
    assert max(row.copies for row in planned) == 3


def test_sampling_depends_on_seed_but_not_partitioning(spark, planned):
    def count_allocations(rows):
        return Counter((row.doc_id, row.copies) for row in rows)

    docs_df = documents(spark, ROWS[::-1], SCHEMA).repartition(5)
    assert count_allocations(
        plan_mix(docs_df, cyclic_weights([1, 2, 3])).collect()
    ) == count_allocations(planned)
    assert count_allocations(
        plan_mix(docs_df, cyclic_weights([1, 2, 3]), seed=1).collect()
    ) != count_allocations(planned)


def test_excess_budget_caps_every_weighted_source_at_max_epochs(spark):
    rows = [
        (1, edge_case_rows()[-1][1], "web"),
        (2, "two words", None),
        (3, "left out", "spam"),
    ]
    plan_df = plan_mix(
        documents(spark, rows, SCHEMA),
        named_weights({"web": 1, None: 5}),
        10,
        max_epochs=2,
    )
    repeated_rows = repeat_documents(plan_df).select("doc_id", "epoch", "key").collect()
    assert sorted(repeated_rows) == [(1, 0, "x"), (1, 1, "x"), (2, 0, "x"), (2, 1, "x")]


def test_empty_input_returns_no_rows(spark):
    assert (
        plan_mix(documents(spark, [], SCHEMA), cyclic_weights([1, 2, 3])).collect()
        == []
    )
