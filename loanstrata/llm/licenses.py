"""License detection by diagonal voting, using only DataFrame operations.

When a document quotes a template, their word n-grams match at a constant position offset, called a *diagonal*.
Insertions and deletions shift the diagonal slightly, so neighbouring diagonals are merged into one span, which
is then verified by its word-level edit distance from the template.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    element_at,
    explode,
    expr,
    flatten,
    get,
    greatest,
    lag,
    length,
    levenshtein,
    lit,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    rpad,
    sequence,
    sort_array,
    spark_partition_id,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from loanstrata.llm.license_notices import LICENSE_NAMES, LICENSE_NOTICES, Template
from loanstrata.llm.row_keys import row_key
from loanstrata.operators.frames import create_literal_df

# After lowercasing A-Z, a word is a sequence of digits, lowercase letters and non-ASCII characters.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Size limit for the template index, which is broadcast.
MAX_TEMPLATE_WORDS = 500_000

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Each distinct template word is encoded as one character, starting at this code point. Other words become "?".
_FIRST_SYMBOL = 0x10000
_DOCUMENT_COLUMNS = ("key", "n_words", "copies")
_TEMPLATE_SCHEMA = "template INT, label STRING, exact BOOLEAN, spelled STRING"
_NGRAM_SCHEMA = "template INT, offset INT, drift INT, gram STRING, symbols STRING"


def _template_words(template: Template) -> list[str]:
    return re.findall(WORD, template.text.translate(_LOWER_CASE))


def _encode_as_symbols(words: Sequence[str]) -> str:
    symbols = {
        word: chr(_FIRST_SYMBOL + i) for i, word in enumerate(dict.fromkeys(words))
    }
    return "".join(symbols[word] for word in words)


def _template_ngrams(
    templates: Sequence[Template], ngram_size: int, max_drift: int
) -> Iterator[dict[str, object]]:
    for template_id, template in enumerate(templates):
        words = _template_words(template)
        size = min(ngram_size, len(words))
        encoded = _encode_as_symbols(words)
        # Cap the drift so that consecutive occurrences of a short template are not merged.
        drift = 0 if template.exact else min(max_drift, len(words) // 4)
        for offset in range(len(words) - size + 1):
            ngram = " ".join(words[offset : offset + size])
            symbols = encoded[offset : offset + size]
            yield {
                "template": template_id,
                "offset": offset,
                "drift": drift,
                "gram": ngram,
                "symbols": symbols,
            }


def _match_ngrams(documents: DataFrame, ngrams: list[dict[str, object]]) -> DataFrame:
    """Return one row per match between a document n-gram and a template position.

    Each document's first position is kept even if unmatched, so that no document is dropped.
    """
    sizes = sorted({len(ngram["symbols"]) for ngram in ngrams})
    lowercased = translate(
        coalesce("text", lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    # Duplicate rows share a key only within an input partition, which limits skew downstream.
    key = row_key("doc_id", "text").withField("task", spark_partition_id()).alias("key")
    tokenized = documents.select(
        key, regexp_extract_all(lowercased, lit(WORD), 0).alias("words")
    )
    shifted = [
        F.slice("words", shift + 1, F.size("words")).alias(f"word{shift}")
        for shift in range(sizes[-1])
    ]
    doc_ngrams = tokenized.select(
        "key",
        F.size("words").alias("n_words"),
        posexplode_outer(arrays_zip(*shifted)).alias("position", "run"),
    )
    hashes = array(
        *[
            xxhash64(lit(size), *[f"run.word{shift}" for shift in range(size)])
            for size in sizes
        ]
    )
    doc_ngrams = doc_ngrams.select("*", posexplode(hashes).alias("size_number", "hash"))

    index = create_literal_df(documents.sparkSession, ngrams, _NGRAM_SCHEMA).withColumn(
        "gram", split("gram", " ")
    )
    index = index.withColumn("gram_hash", xxhash64(F.size("gram"), "gram"))
    words = F.slice(
        array(*[f"run.word{shift}" for shift in range(sizes[-1])]), 1, F.size("gram")
    )
    votes = doc_ngrams.join(
        broadcast(index),
        (col("hash") == col("gram_hash")) & (words == col("gram")),
        "left",
    )
    is_start = (coalesce("position", lit(0)) == 0) & (col("size_number") == 0)
    votes = votes.filter(col("template").isNotNull() | is_start)
    return votes.withColumn("diagonal", col("position") - col("offset"))


def _merged_diagonals(votes: DataFrame) -> DataFrame:
    """Merge neighbouring diagonals into bands, with ``hits`` in document order and the duplicate count in ``copies``."""
    diagonals = votes.repartition("key").groupBy(
        "key", "n_words", "template", "drift", "diagonal"
    )
    diagonals = diagonals.agg(
        collect_set(struct("position", "symbols")).alias("hits"),
        count("*").alias("votes"),
    )
    diagonals = diagonals.withColumn("copies", expr("votes div size(hits)"))
    window = Window.partitionBy("key", "template").orderBy("diagonal")
    is_new_band = col("diagonal") - lag("diagonal").over(window) > col("drift")
    bands = diagonals.withColumn("apart", is_new_band).withColumn(
        "band", count_if("apart").over(window)
    )
    hits = sort_array(array_distinct(flatten(collect_list("hits"))))
    return bands.groupBy(*_DOCUMENT_COLUMNS, "template", "band").agg(hits.alias("hits"))


def _verified_span(min_similarity: float) -> Column:
    """Return a band's span and its similarity to the template, or null if the similarity is below the threshold."""
    hits = col("hits")
    last_hit = element_at("hits", -1)

    def pad_to_next_hit(hit: Column, i: Column) -> Column:
        gap = get(hits, i + 1)["position"] - hit["position"]
        return rpad(hit["symbols"], coalesce(gap, length(hit["symbols"])), lit("?"))

    encoded_span = array_join(transform(hits, pad_to_next_hit), "")
    similarity = 1 - levenshtein(encoded_span, "spelled") / greatest(
        length(encoded_span), length("spelled")
    )
    span = struct(
        hits[0]["position"].cast("long").alias("start"),
        (last_hit["position"] + length(last_hit["symbols"])).cast("long").alias("stop"),
        "label",
        "exact",
        similarity.alias("similarity"),
    )
    return when(similarity >= when(col("exact"), 1.0).otherwise(min_similarity), span)


def _resolve_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Keep only the highest-similarity spans where fuzzy matches overlap, as related licenses have similar notices."""
    partition_columns = ["key", "span.exact"]
    window = Window.partitionBy(*partition_columns).orderBy("span")
    prev_max_stop = F.max("span.stop").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = spans.withColumn("apart", col("span.start") >= prev_max_stop)
    spans = spans.withColumn("place", count_if("apart").over(window))
    is_best = col("span.similarity") == F.max("span.similarity").over(
        Window.partitionBy(*partition_columns, "place")
    )
    return spans.withColumn("span", when(is_best, col("span")))


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = LICENSE_NAMES + LICENSE_NOTICES,
    min_similarity: float = 0.7,
    ngram_size: int = 3,
    max_drift: int = 8,
) -> DataFrame:
    """Find spans in ``documents`` (doc_id, text) that match any template, ignoring ASCII case and punctuation.

    Diagonals at most ``max_drift`` words apart are merged. A span's similarity is 1 minus its edit distance from
    the template, normalized by the longer of the two. Words not covered by a matching n-gram count as edits.

    Returns doc_id, n_words and spans. Spans are sorted by position and contain start and stop (a zero-based,
    half-open word range), label, exact and similarity.

    The output has one row per input row, including duplicate rows and null or duplicate ids. A null or empty text
    has no words and no spans, and long texts are not truncated. Overlapping spans that tie on similarity are all
    kept. Extra columns are ignored, and empty input returns an empty result.
    """
    word_counts = [len(_template_words(template)) for template in templates]
    if (
        not word_counts
        or min(word_counts) == 0
        or sum(word_counts) > MAX_TEMPLATE_WORDS
    ):
        raise ValueError(
            f"every template needs a word, and all together at most {MAX_TEMPLATE_WORDS}"
        )
    template_rows = [
        {
            "template": i,
            "label": entry.label,
            "exact": entry.exact,
            "spelled": _encode_as_symbols(_template_words(entry)),
        }
        for i, entry in enumerate(templates)
    ]
    bands = _merged_diagonals(
        _match_ngrams(
            documents, list(_template_ngrams(templates, ngram_size, max_drift))
        )
    )
    bands = bands.join(
        broadcast(
            create_literal_df(documents.sparkSession, template_rows, _TEMPLATE_SCHEMA)
        ),
        "template",
        "left",
    )
    spans = _resolve_overlapping_spans(
        bands.select(*_DOCUMENT_COLUMNS, _verified_span(min_similarity).alias("span"))
    )
    result = spans.groupBy(*_DOCUMENT_COLUMNS).agg(
        sort_array(collect_list("span")).alias("spans")
    )
    result = result.withColumn("copy", explode(sequence(lit(1), "copies")))
    return result.select(
        col("key.id").alias("doc_id"), col("n_words").cast("long"), "spans"
    )
