"""Corpus preprocessing pipeline: toxicity filtering, fuzzy and substring deduplication, source mixing, tokenisation.

Each stage consumes the previous stage's output. All but the last return only the five columns of
``documents``. Every stage returns an empty table for empty input, and no stage truncates text
to a maximum length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from loanstrata.llm.byte_pairs import decode, encode
from loanstrata.llm.jaccard_join import drop_near_duplicates
from loanstrata.llm.labelled import training_labels
from loanstrata.llm.mixing import cyclic_weights, plan_mix, repeat_documents
from loanstrata.llm.queries import (
    SOURCE_WEIGHTS,
    TOXICITY_THRESHOLD,
    load_production_vocabulary,
    read_table,
    token_digests,
)
from loanstrata.llm.scratch import materialize
from loanstrata.llm.substring_dedup import remove_duplicate_passages
from loanstrata.llm.toxicity import fit_toxicity_model, score_toxicity

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a toxicity score below 0.7, using a model trained on the ``labels`` table in ``sf_dir``.

    Scores depend only on the text, so duplicate rows get the same result. Rows with null or empty text are kept.
    """
    model = fit_toxicity_model(
        docs, training_labels(read_table(spark, sf_dir, "labels"), "toxic")
    )
    return (
        score_toxicity(docs.select(*COLUMNS), model)
        .filter(col("score") < TOXICITY_THRESHOLD)
        .select(*COLUMNS)
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate rows and near duplicates, keeping the document with the lowest id in each cluster.

    Documents with null or empty text are excluded from clustering and kept.
    """
    return drop_near_duplicates(docs.select(*COLUMNS))


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove all duplicated passages of at least 35 words, and drop documents left with no words.

    Documents without such a passage, including null and empty ones, are unchanged.
    """
    has_removals = col("n_removed") > 0
    cleaned = remove_duplicate_passages(docs.select(*COLUMNS)).filter(
        ~has_removals | (col("n_removed") < col("n_words"))
    )
    return cleaned.withColumn(
        "n_chars", when(has_removals, length("text")).otherwise(col("n_chars"))
    ).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each document 0 to 3 times, preserving its id, to match source weights that cycle through 1, 2 and 3.

    Documents without a source are treated as a single source, ordered last.
    """
    return repeat_documents(
        plan_mix(docs.select(*COLUMNS), cyclic_weights(SOURCE_WEIGHTS))
    ).select(*COLUMNS)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every row, including duplicates, into token ``ids`` and add digests of the ids and the decoded text.

    Null or empty text produces no tokens.
    """
    vocabulary = load_production_vocabulary()
    tokens = encode(docs.select("doc_id", "text", "lang", "source"), vocabulary)
    return decode(tokens, vocabulary).select(
        "doc_id", *token_digests(), "lang", "source", "ids"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("jaccard_join", keep_one_of_each),
    ("substring_dedup", cut_repeats),
    ("source_mix", mix_sources),
    ("byte_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
