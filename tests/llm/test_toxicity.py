"""Tests for toxicity scoring. All insults and their obfuscated forms are synthetic test data."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from loanstrata.llm.character_model import GAP, N_CONTEXTS, N_SYMBOLS, symbol_of
from loanstrata.llm.deobfuscation import Deobfuscator, build_lattice
from loanstrata.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.corpora import documents, edge_case_rows, prose, text
from tests.support.folders import create_df

INSULTS = ["idiot", "stupid", "loser", "fool", "worthless"]
LABELS_SCHEMA = "doc_id BIGINT, label INT"


def body(doc_id: int) -> str:
    rng, words = random.Random(doc_id), prose(doc_id, 20 + doc_id % 150) + [
        "a",
        "cool",
        "list",
        "well",
        "known",
    ]
    if doc_id % 5 == 0:
        words += (
            rng.choices(INSULTS, k=1 + doc_id % 3)
            if doc_id % 2
            else [f"grox{word}" for word in words[:2]]
        )
    return text(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def model(spark):
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(600)] + [
        (None, 1),
        (9001, 0),
        (9002, None),
    ]
    train_df = documents(
        spark, [(doc_id, body(doc_id)) for doc_id in range(600)] + edge_case_rows()
    )
    return fit_toxicity_model(train_df, create_df(spark, labels, LABELS_SCHEMA))


def test_character_model_probabilities_sum_to_one(model):
    assert np.exp(-model.costs).reshape(N_CONTEXTS, N_SYMBOLS).sum(
        axis=1
    ) == pytest.approx(1, abs=1e-4)


@pytest.mark.parametrize(
    ("disguised", "plain"),
    [
        ("You 1D10T!", "you idiot!"),
        ("10$3r, w0r7h1355", "loser, worthless"),
        ("stuuuupiiid foooool", "stupid fool"),
        ("iiddiioott", "idiot"),
        ("so s t u p i d today", "so stupid today"),
        ("l.o.s.e.r and id!ot and st*pid", "loser and idiot and stupid"),
        ("id\u200biot f 0 0 l", "idiot fool"),
        ("a cool list of 2024, 3.14!!", "a cool list of 2024, 3.14!!"),
    ],
)
def test_restores_obfuscated_text_and_preserves_plain_text(model, disguised, plain):
    assert Deobfuscator(model.costs).restore(disguised) == plain


@pytest.mark.parametrize("stretch", ["l1s7", "b4aa-1e", "k*6o"])
def test_viterbi_finds_minimum_cost_path(model, stretch):
    def compute_path_cost(path) -> float:
        total = sum(channel_cost for _, channel_cost in path)
        context = 0
        for symbol in map(symbol_of, "".join(candidate for candidate, _ in path) + " "):
            ngram = context * N_SYMBOLS + symbol
            total = total + (model.costs[ngram] if ngram else 0)
            context = 0 if symbol == GAP else ngram % N_CONTEXTS
        return total

    best_path = min(itertools.product(*build_lattice(stretch)), key=compute_path_cost)
    assert Deobfuscator(model.costs).restore(stretch) == "".join(
        candidate for candidate, _ in best_path
    )


def test_scores_held_out_obfuscated_and_edge_case_documents(spark, model):
    rows = [(doc_id, body(doc_id)) for doc_id in range(600, 800)]
    rows += [
        (1000, text(prose("x", 40), ["5tup1d", "l o s e r"])),
        (1005, text(prose("y", 60_000), INSULTS * 40)),
    ]
    rows += [
        (1001, "a1" * 20_000),
        *[(9001, edge_text) for _, edge_text in edge_case_rows()],
    ]
    scored = score_toxicity(documents(spark, rows), model).collect()
    assert len(scored) == len(rows)
    assert [
        row.doc_id for row in scored if (row.score >= 0.7) != (row.doc_id % 5 == 0)
    ] == []
    assert next(row.restored for row in scored if row.doc_id == 1000).endswith(
        " stupid loser"
    )
    assert "grox-" in model.lexicon


def test_empty_input_yields_neutral_model_and_no_scores(spark):
    empty_model = fit_toxicity_model(
        documents(spark, []), create_df(spark, [], LABELS_SCHEMA)
    )
    assert score_toxicity(documents(spark, []), empty_model).collect() == []
    assert (
        score_toxicity(documents(spark, [(1, "1d10t")]), empty_model).first().score
        == 0.5
    )
