"""Small test corpora. All words, addresses and numbers are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df

SCHEMA = "doc_id long, text string"

SYLLABLES = {
    "north": "sk ør val heim rud dal fj ten bru ly".split(),
    "south": "ma lo ri ne za pi co tu à mi".split(),
    "east": "ка ро ми ст ле ну да во".split(),
}

# Column names that operators use internally, plus some that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "_ __ a.b block carried digest digit document found group kept key keep_id rank rest row score size "
    "spans target text_hash token_ids"
).split()


def generate_text(seed: int, num_words: int, language: str = "north") -> str:
    """Generate random sentences from a small synthetic vocabulary."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(num_words)
    )
    return " ".join(word + rng.choice(["", "", "", "", "", ",", "."]) for word in words)


def replace_random_words(text: str, seed: int, num_edits: int = 1) -> str:
    """Return ``text`` with randomly chosen words replaced by new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\v\f"),
    (4, "x"),
    (5, generate_text(5, 80)),
    (5, generate_text(5, 80)),
    (5, generate_text(6, 80)),
    (None, generate_text(5, 80)),
    (None, None),
    (-(2**63), generate_text(7, 60, "east")),
    (2**62, generate_text(7, 60, "east")),
    (8, "\0 a\0 a     \x1c \x85 😀😀 É é ǅ İ"),
    (9, "a" * 70_000),
    (10, "a" * 69_999 + "b"),
    (11, generate_text(11, 90_000)),
    (12, "<|endoftext|> it's  \n\n 12345 "),
]


def documents(
    spark: SparkSession, rows: list[tuple], schema: str = SCHEMA
) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns that expose column name collisions."""
    extra_columns = {
        name: F.create_map(F.lit("extra"), F.lit(1))
        for name in CONFLICTING_COLUMN_NAMES
    }
    return make_df(spark, rows, schema).repartition(3).withColumns(extra_columns)
