"""Builders for small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support.folders import create_df

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu za".split()

# Column names that the operators use internally.
CLASHING_NAMES = (
    "key others item score size draw origin n_words spans seeds layout rare_ids copies cutoff epochs row result "
    "document copy count value group votes address lines partners _salt"
).split()


def prose(seed: object, n_words: int) -> list[str]:
    """Generate seeded random words. Different seeds share no long word sequence."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    ]


def text(*parts: Iterable[str]) -> str:
    return " ".join(word for part in parts for word in part)


def replace_words(words: Sequence[str], seed: object, n_edits: int) -> list[str]:
    """Return a copy of `words` with `n_edits` randomly chosen words replaced."""
    replacements = dict(
        zip(
            random.Random(str(seed)).sample(range(len(words)), n_edits),
            prose(seed, n_edits),
        )
    )
    return [replacements.get(position, word) for position, word in enumerate(words)]


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with null/empty texts, null/duplicate ids, a duplicate row, unusual characters and a very long text."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\r\v\f "),
        (None, text(prose("no id", 50))),
        (None, text(prose("no id either", 40))),
        (9004, text(prose("shared id", 45))),
        (9004, text(prose("shared id again", 45))),
        (9005, text(prose("repeated", 60))),
        (9005, text(prose("repeated", 60))),
        (9006, "ÉTÉ\u00a0İstanbul \u212a 中文 😀 a\x00b\x1c c\u2028d\r\n"),
        (9007, text(prose("long", 330_000))),
    ]


def documents(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = "doc_id BIGINT, text STRING",
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns whose names clash with the operators' internal ones."""
    return with_clashing_columns(create_df(spark, rows, schema))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.repartition(3).withColumns(
        {name: lit("x") for name in [*CLASHING_NAMES, "a.b"]}
    )
