from __future__ import annotations

import itertools
import random
import sys
from collections import Counter
from unittest import mock

import pyarrow as pa
import pyarrow.compute as pc
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from loanstrata.llm.byte_pairs import (
    SPLIT_PATTERN,
    Vocabulary,
    _FrequentWords,
    _PreTokens,
    decode,
    encode,
    encode_distinct_words,
    merge_pairs,
)
from loanstrata.llm.queries import load_production_vocabulary
from tests.llm.corpora import documents, edge_case_rows
from tests.support.compare import assert_rows_equal

TEXT_FRAGMENTS = [
    *" \n\t\r\x1c\x85\u00a0\u2003\u3000'.!1٣éß中😀€",
    "  ",
    "'s",
    "'ll",
    "'S",
    "the",
    "<|endoftext|>",
    "e\u0301",
]


@pytest.fixture(scope="module")
def vocabulary():
    return load_production_vocabulary()


@pytest.fixture(scope="module")
def library(vocabulary):
    return tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


def split(texts: list[str | None]) -> list[list[str]]:
    pre_tokens = _PreTokens(pa.array(texts, pa.string()), SPLIT_PATTERN)
    words = pre_tokens.distinct.take(pre_tokens.codes).cast(pa.string()).to_pylist()
    return [words[start:stop] for start, stop in itertools.pairwise(pre_tokens.first)]


@settings(deadline=None)
@given(word=st.text("aeinrstéü中", min_size=1, max_size=60))
def test_merge_pairs_matches_tiktoken(vocabulary, library, word):
    assert merge_pairs(word.encode(), vocabulary.ranks) == library.encode_ordinary(word)


@pytest.mark.parametrize("frequent_words", [0, 300, 1 << 19])
def test_encode_matches_tiktoken_and_round_trips(
    large_scale_spark, vocabulary, library, frequent_words
):
    rng = random.Random(frequent_words)
    rows = [(i, "".join(rng.choices(TEXT_FRAGMENTS, k=i % 25))) for i in range(1500)]
    rows += [(2000, "a" * 20_000), (2001, " " * 5_000 + "x"), *edge_case_rows()]
    decoded_df = decode(
        encode(documents(large_scale_spark, rows), vocabulary, frequent_words),
        vocabulary,
    )
    expected = [
        (doc_id, library.encode_ordinary(body or ""), (body or "").encode(), "x")
        for doc_id, body in rows
    ]
    assert_rows_equal(decoded_df.select("doc_id", "ids", "decoded", "key"), expected)


def test_each_distinct_word_is_encoded_once(spark, vocabulary):
    words_df = encode_distinct_words(
        documents(spark, [(i, "to be or not to be") for i in range(9)]), vocabulary
    )
    assert_rows_equal(
        words_df.select("word", "uses"),
        [(b"to", 9), (b" be", 18), (b" or", 9), (b" not", 9), (b" to", 9)],
    )


def test_pre_tokenizer_matches_regex_on_all_short_texts_without_using_regex():
    texts = [
        "".join(text)
        for size in range(6)
        for text in itertools.product(" \n\u3000'slreé1.", repeat=size)
    ]
    texts += [
        None,
        *(
            f"we{separator}'{suffix}n"
            for separator in ("", " ")
            for suffix in ("t", "ve", "m", "d", "v", "T")
        ),
    ]
    random.Random(0).shuffle(texts)
    find_all = regex.compile(SPLIT_PATTERN).findall
    with mock.patch.object(
        regex, "compile", side_effect=AssertionError("words are matched one by one")
    ):
        assert split(texts) == [find_all(text or "") for text in texts]


def test_pre_tokenizer_matches_regex_on_every_unicode_character():
    characters = (
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point <= 0xDFFF
    )
    text = "".join(f"a{character}1.{character}" for character in characters)
    assert split([text]) == [regex.findall(SPLIT_PATTERN, text)]


def test_uses_custom_split_pattern_from_vocabulary(spark, vocabulary):
    pattern = SPLIT_PATTERN.replace(r"\p{N}+", r"\p{N}{1,3}")
    texts = ["it's 1234567  times", "", "中文 1234567\n"]
    words_df = encode_distinct_words(
        documents(spark, list(enumerate(texts))), Vocabulary(vocabulary.ranks, pattern)
    )
    expected = Counter(
        word.encode() for text in texts for word in regex.findall(pattern, text)
    )
    assert_rows_equal(words_df.select("word", "uses"), list(expected.items()))


def test_frequent_word_lookup_needs_few_comparisons_per_word():
    frequent_words = _FrequentWords(
        pa.array([b" w%d" % word_id for word_id in range(1, 100_001)])
    )
    word_ids = range(1, 200_000, 100)
    with mock.patch.object(pc, "equal", wraps=pc.equal) as equal_spy:
        actual = frequent_words.numbers_of(
            pa.array([b" w%d" % word_id for word_id in word_ids])
        )
    assert actual.tolist() == [
        word_id if word_id <= 100_000 else 0 for word_id in word_ids
    ]
    assert (
        0
        < sum(len(call.args[0]) for call in equal_spy.call_args_list)
        < 2 * len(word_ids)
    )


def test_unknown_and_null_ids_decode_to_null(spark, vocabulary):
    token_id = vocabulary.ranks[b"a"]
    rows = [
        (1, None),
        (2, []),
        (3, [token_id, 10**6]),
        (4, [None]),
        (5, [-1]),
        (6, [token_id, token_id]),
    ]
    decoded_df = decode(
        spark.createDataFrame(rows, "n INT, ids ARRAY<INT>"), vocabulary
    ).select("n", "decoded")
    assert_rows_equal(
        decoded_df, [(1, None), (2, b""), (3, None), (4, None), (5, None), (6, b"aa")]
    )


def test_encode_handles_empty_input_and_null_or_empty_texts(spark, vocabulary):
    assert encode(documents(spark, []), vocabulary).collect() == []
    assert_rows_equal(
        encode(documents(spark, [(1, None), (2, "")]), vocabulary).select(
            "doc_id", "ids"
        ),
        [(1, []), (2, [])],
    )
