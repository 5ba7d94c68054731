"""Queries that run each operator with production parameters on its full input table in a data directory."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    length,
    lit,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
)

from loanstrata.llm.byte_pairs import Vocabulary, decode, encode
from loanstrata.llm.embedding_dedup import embedding_classes
from loanstrata.llm.jaccard_join import jaccard_classes
from loanstrata.llm.labelled import held_out, training_labels
from loanstrata.llm.licenses import scan_licenses
from loanstrata.llm.mixing import cyclic_weights, plan_mix
from loanstrata.llm.page_differencing import extract_main_text
from loanstrata.llm.quality_classifier import fit_quality_model, score_quality
from loanstrata.llm.quality_rules import apply_quality_rules
from loanstrata.llm.substring_dedup import remove_duplicate_passages
from loanstrata.llm.toxicity import fit_toxicity_model, score_toxicity
from loanstrata.llm.words import WORD

QUALITY_THRESHOLD = 0.5
TOXICITY_THRESHOLD = 0.7
SOURCE_WEIGHTS = (1, 2, 3)
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

# DuckDB reference implementation of repeated_passages; not designed to scale.
REPEATED_PASSAGES_SQL = f"""
WITH split AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '{WORD}') AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 35 THEN string_agg(word, ' ') OVER ahead END AS sequence
    FROM placed WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
),
counted AS (SELECT *, count(sequence) OVER (PARTITION BY sequence) AS uses FROM windows),
judged AS (
    SELECT *, max(uses) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) > 1 AS removed FROM counted
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_production_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the multilingual vocabulary from ``tokenizer_dir`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return Vocabulary.read(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / RANKS_FILE
    )


def _concat_span_labels(spans: Column) -> Column:
    return array_join(sort_array(array_distinct(spans["label"])), ",")


def _predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact license-name matches (the base columns), all matched licenses and the top score."""
    exact_matches = F.filter("spans", lambda span: span["exact"])
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(exact_matches).cast("long").alias("n_base"),
        array_min(exact_matches["start"]).alias("first_word"),
        array_max(exact_matches["start"]).alias("last_word"),
        _concat_span_labels(exact_matches).alias("base_labels"),
        _concat_span_labels(col("spans")).alias("labels"),
        coalesce(array_max("spans.similarity"), lit(0.0)).alias("score"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's measures and whether it passes the length, repetition and label-model filters."""
    base_failed = (col("n_words") < 10) | (
        100 * col("n_repeat_words") > 20 * col("n_words")
    )
    return apply_quality_rules(read_table(spark, data_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        (~base_failed & col("good")).alias("kept"),
        "probability",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count, with round-robin source weights 1, 2, 3 and a three-epoch cap."""
    planned = plan_mix(
        read_table(spark, data_dir, "documents"), cyclic_weights(SOURCE_WEIGHTS)
    )
    sampled_words = col("size") * col("copies")
    return planned.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "copies",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on the labels outside the held-out fold."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_quality_model(
        documents, training_labels(read_table(spark, data_dir, "labels"), "quality")
    )
    return _predictions(score_quality(documents, model), QUALITY_THRESHOLD)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard similarity threshold of 0.75 over five-word shingles."""
    return jaccard_classes(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the labels outside the held-out fold."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_toxicity_model(
        documents, training_labels(read_table(spark, data_dir, "labels"), "toxic")
    )
    return _predictions(score_toxicity(documents, model), TOXICITY_THRESHOLD)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings within each label at a cosine similarity threshold of 0.98."""
    return embedding_classes(read_table(spark, data_dir, "embeddings"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages of 35+ words and return each document's word counts and a digest of the remainder."""
    remaining_text = array_join(
        regexp_extract_all(coalesce("text", lit("")), lit(WORD), 0), " "
    )
    deduplicated = remove_duplicate_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2(remaining_text, 256).alias("kept_sha256")
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded bytes."""
    vocabulary = load_production_vocabulary(tokenizer_dir)
    tokens = encode(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), vocabulary
    )
    return decode(tokens, vocabulary).select("doc_id", *token_digests())


def token_digests() -> list[Column]:
    """Build the n_tokens, ids_sha256 and decoded_sha256 columns from ``ids`` and their ``decoded`` bytes."""
    return [
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and the number of boilerplate lines removed by diffing and by markup."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("long")
    return extracted.select(
        "page_id",
        "url",
        "text",
        n_chars.alias("n_chars"),
        "n_shared_lines",
        "n_marked_lines",
    )
