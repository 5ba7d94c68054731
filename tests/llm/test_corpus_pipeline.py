"""Test the pipeline on a synthetic corpus seeded with toxic text, duplicates and repeated passages."""

from __future__ import annotations

import hashlib
from collections import Counter

import pytest

import corpus_pipeline
from loanstrata.llm.scratch import materialize
from tests.llm.corpora import (
    documents,
    replace_words,
    edge_case_rows,
    prose,
    text,
    with_clashing_columns,
)
from tests.support.folders import create_df

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
TOXIC = range(0, 200, 5)
PASSAGE = prose("passage", 55)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    bodies = {
        doc_id: text(prose(doc_id, 100), ["idiot", "fool"] * (doc_id in TOXIC))
        for doc_id in range(200)
    }
    bodies |= {
        300: bodies[1],
        301: text(replace_words(prose(2, 100), "near", 1)),
        304: text(PASSAGE),
    }
    bodies |= {doc_id: text(prose(doc_id, 100), PASSAGE) for doc_id in (302, 303)}
    rows = [
        (doc_id, body, "xx", f"s{doc_id % 3}", len(body))
        for doc_id, body in bodies.items()
    ]
    rows += [(doc_id, body, None, None, None) for doc_id, body in edge_case_rows()]
    path = tmp_path_factory.mktemp("corpus")
    documents(spark, rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    labels = [(doc_id, 1, int(doc_id in TOXIC)) for doc_id in range(150)]
    create_df(spark, labels, "doc_id BIGINT, quality INT, toxic INT").write.parquet(
        f"{path}/labels.parquet"
    )
    return str(path)


@pytest.fixture(scope="module")
def after(spark, folder):
    """Return the output rows of each stage. Every stage's input includes extra columns with conflicting names."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    results = {"input": docs.select(*corpus_pipeline.COLUMNS).collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, with_clashing_columns(docs), folder), name)
        results[name] = docs.collect()
    return results


def dropped_ids(input_rows, output_rows) -> list[int]:
    return sorted(
        row.doc_id for row in (Counter(input_rows) - Counter(output_rows)).elements()
    )


def test_toxicity_filter_removes_only_toxic_documents(after):
    assert dropped_ids(after["input"], after["toxicity"]) == list(TOXIC)


def test_jaccard_join_keeps_one_document_per_duplicate_group(after):
    assert dropped_ids(after["toxicity"], after["jaccard_join"]) == [300, 301, 9005]


def test_substring_dedup_removes_shared_passage_and_preserves_other_documents(after):
    assert dropped_ids(after["jaccard_join"], after["substring_dedup"]) == [
        302,
        303,
        304,
    ]
    actual = {
        row.doc_id: (row.text, row.n_chars)
        for row in after["substring_dedup"]
        if row.doc_id in (302, 303, 304)
    }
    assert actual == {
        doc_id: (unique_text := text(prose(doc_id, 100)), len(unique_text))
        for doc_id in (302, 303)
    }


def test_source_mix_upsamples_small_sources_up_to_three_times(after):
    row_counts = Counter(after["source_mix"])
    assert set(row_counts) <= set(after["substring_dedup"])
    assert {row_counts[row] for row in after["substring_dedup"] if row.source} == {3}


def test_byte_bpe_round_trips_every_source_mix_row(after):
    expected = Counter(
        (row.doc_id, hashlib.sha256((row.text or "").encode()).hexdigest())
        for row in after["source_mix"]
    )
    assert (
        Counter((row.doc_id, row.decoded_sha256) for row in after["byte_bpe"])
        == expected
    )


def test_all_stages_except_last_return_document_columns(after):
    assert all(
        tuple(after[name][0].__fields__) == corpus_pipeline.COLUMNS
        for name, _ in corpus_pipeline.STAGES[:-1]
    )


def test_empty_corpus_returns_no_rows(spark, folder, tmp_path):
    for table in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{table}.parquet").limit(0).write.parquet(
            f"{tmp_path}/{table}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
