"""Build small corpora for tests. All words, documents and conversations in these tests are synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.tables import SCHEMAS
from cohortlens.runtime import create_local_df

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu ya zé on ar".split()


def generate_words(rng: random.Random, n_words: int) -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES, k=rng.choice([1, 2, 3, 3, 4])))
        for _ in range(n_words)
    ]


def generate_prose(rng: random.Random, n_words: int) -> str:
    """Generate random text with about twelve words per sentence and a few sentences per line."""
    text, is_sentence_start = "", True
    for word in generate_words(rng, n_words):
        separator = rng.choices([" ", ", ", ". ", ".\n"], [86, 6, 6, 2])[0]
        text = text + (word.title() if is_sentence_start else word) + separator
        is_sentence_start = "." in separator
    return text.strip()


def make_corpus_table(
    spark: SparkSession, name: str, rows: Iterable[Sequence]
) -> DataFrame:
    return create_local_df(spark, rows, SCHEMAS[name])


def make_documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    """Create a documents DataFrame with a single language and source. IDs count up from 0 by default."""
    rows = [
        (ids[i] if ids else i, text, "en", "web", len(text or ""))
        for i, text in enumerate(texts)
    ]
    return make_corpus_table(spark, "documents", rows)


def with_extra_columns(df: DataFrame, *col_names: str) -> DataFrame:
    """Add the given columns, plus one with a dotted name, all set to the sentinel value "mine"."""
    return df.withColumns({name: F.lit("mine") for name in (*col_names, "a.b")})


def extra_columns_preserved(df: DataFrame, *col_names: str) -> bool:
    return all(
        row[name] == "mine" for row in df.collect() for name in (*col_names, "a.b")
    )
