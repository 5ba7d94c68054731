"""Validate the queries on the sample tables against brute-force results, reference SQL and held-out labels."""

from __future__ import annotations

import hashlib
import html
import re
import zlib
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
import tiktoken

from loanstrata.llm import queries
from tests.llm import brute_force
from tests.support.compare import assert_rows_equal


def records(data_dir: str, table_name: str) -> list[dict[str, object]]:
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(sample_dir):
    return [(row["doc_id"], row["text"]) for row in records(sample_dir, "documents")]


def test_license_scan(spark, sample_dir, texts):
    rows = queries.license_scan(spark, sample_dir).collect()
    assert_rows_equal(
        [row[:6] for row in rows],
        [(doc_id, *brute_force.match_license_names(text)) for doc_id, text in texts],
    )
    assert all(
        set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        for row in rows
    )
    assert all((row.score > 0) == bool(row.labels) and row.score <= 1 for row in rows)


def test_quality_verdicts(spark, sample_dir, texts):
    rows = queries.quality_verdicts(spark, sample_dir).collect()
    assert_rows_equal(
        [row[:6] for row in rows],
        [(doc_id, *brute_force.base_measures(text)) for doc_id, text in texts],
    )
    assert not any(row.kept and row.base_failed for row in rows)
    labels = {row["doc_id"]: row["quality"] for row in records(sample_dir, "labels")}
    label_matches = [
        row.kept == labels[row.doc_id]
        for row in rows
        if row.doc_id in labels and not row.base_failed
    ]
    assert sum(label_matches) >= 0.98 * len(label_matches)


@pytest.mark.parametrize(
    ("query", "column"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_classifiers_on_held_out_labels(spark, sample_dir, texts, query, column):
    rows = query(spark, sample_dir).collect()
    assert_rows_equal(
        [row[:2] for row in rows],
        [(doc_id, zlib.crc32(b"%d" % doc_id) % 3 == 1) for doc_id, _ in texts],
    )
    labels = {row["doc_id"]: row[column] for row in records(sample_dir, "labels")}
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    )
    assert (
        confusion_matrix[0, 0] + confusion_matrix[1, 1]
        >= 0.95 * confusion_matrix.total()
    )
    assert (
        confusion_matrix[1, 1] >= 3 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] >= 9 * confusion_matrix[0, 1]
    )


def test_source_mix(spark, sample_dir, texts):
    rows = queries.source_mix(spark, sample_dir).collect()
    assert_rows_equal(
        [row[:2] for row in rows],
        [(doc_id, len(brute_force.split_words(text))) for doc_id, text in texts],
    )
    assert sum(row.taken for row in rows) == pytest.approx(
        sum(row.size for row in rows), rel=0.02
    )


def test_near_duplicate_documents(spark, sample_dir, texts):
    assert_rows_equal(
        queries.near_duplicate_documents(spark, sample_dir),
        brute_force.jaccard_classes(texts),
    )


def test_near_duplicate_embeddings(spark, sample_dir):
    rows = [tuple(row.values()) for row in records(sample_dir, "embeddings")]
    assert_rows_equal(
        queries.near_duplicate_embeddings(spark, sample_dir),
        brute_force.cosine_clusters(rows),
    )


def test_repeated_passages(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries.REPEATED_PASSAGES_SQL).fetchall()
    assert_rows_equal(queries.repeated_passages(spark, sample_dir), expected)


def test_page_texts(spark, sample_dir):
    def extract_article_text(page_html: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page_html)[1]
        )
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", b)).split())
                    for b in blocks
                ),
            )
        )

    pages = records(sample_dir, "pages")
    expected = [
        (
            row["page_id"],
            row["url"],
            body := extract_article_text(row["html"]),
            len(body),
        )
        for row in pages
    ]
    assert_rows_equal(
        queries.page_texts(spark, sample_dir).select(
            "page_id", "url", "text", "n_chars"
        ),
        expected,
    )


def test_token_round_trip(spark, sample_dir, texts):
    vocabulary = queries.load_production_vocabulary()
    tokenizer = tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    encoded = [
        (doc_id, tokenizer.encode_ordinary(text), text) for doc_id, text in texts
    ]
    expected = [
        (doc_id, len(ids), digest(",".join(map(str, ids))), digest(text))
        for doc_id, ids, text in encoded
    ]
    assert_rows_equal(queries.token_round_trip(spark, sample_dir), expected)
