"""Small test corpora and related helpers. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import table

SYLLABLES = {
    "en": "th er an in ou st ly wh ed ing".split(),
    "de": "sch ung keit ü ß ei pf tz ach ber".split(),
    "fr": "eau é oi que ç ê aux elle ier è".split(),
}
# Column names the operators use internally, for testing name collisions.
CLASHING_COLUMNS = (
    *(
        "doc",
        "doc_",
        "keep",
        "row_no",
        "node",
        "rate",
        "score",
        "lane",
        "position",
        "shingle",
        "words",
        "label",
    ),
    *(
        "count",
        "first",
        "stays",
        "n_tokens",
        "host",
        "digest",
        "rule",
        "spans",
        "toxic",
        "item_id",
        "a b.c",
    ),
)


def generate_text(seed: int, n_words: int, lang: str = "en") -> str:
    """Generate deterministic pseudo-random text whose word sequences do not overlap with those of other seeds."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(n_words)
    )


LONG_TEXT = "\n".join(generate_text(1000 + line, 50) for line in range(1200))
REPEATED_TEXT = generate_text(999, 30)
EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \n\t\n"),
    (904, "🎂 नाश्ता \x00 İß 12"),
    (905, LONG_TEXT),
    (906, "x" * 20_000),
    (907, REPEATED_TEXT),
    (907, REPEATED_TEXT),
    (907, generate_text(998, 30)),
    (None, generate_text(997, 30)),
    (None, None),
]


def make_corpus(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame of documents from (doc_id, text) or (doc_id, text, lang) tuples."""
    return table(spark, "doc_id long, text string, lang string", rows).repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in CLASHING_COLUMNS if name not in df.columns}
    )


def in_order(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, matching the order returned by ``values``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
