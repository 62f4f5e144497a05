"""Synthetic documents for testing the corpus operators."""

from __future__ import annotations

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Three synthetic languages.
SYLLABLES = {
    "ka": "ka ki ku ta to shi no mi ra yo".split(),
    "ol": "ol ström berg vik hä lund sö dal fors näs".split(),
    "ру": "ра бо та ли вос ход ну ка мир да".split(),
}

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    id text_hash row node key root kept score spans results label count rank fingerprint signature
    content digest document n_tokens ids start cluster group part bin_id word length held_out
""".split()

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: object, num_words: int, language: str = "ka") -> str:
    rng = random.Random(f"{seed} {language}")
    word_syllables = (
        rng.choices(SYLLABLES[language], k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER_CASE))


def documents(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from tuples holding the leading columns of ``SCHEMA``."""
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    return spark.createDataFrame(table).repartition(num_partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = [
        name
        for name in (*CONFLICTING_COLUMN_NAMES, "odd.name")
        if name not in df.columns
    ]
    return df.select("*", *(F.lit("other").alias(name) for name in extra_columns))


EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "ka", "a"),
    (3, " \t\r\n\x0b\x0c", "ka", "a"),
    (4, "12 345 !?", "ol", None),
    (5, "ka", None, "b"),
    (6, generate_text("twice", 40), "ka", "b"),
    (6, generate_text("twice", 40), "ka", "b"),
    (7, generate_text("one id", 30, "ol"), "ol", "a"),
    (7, generate_text("two texts", 30, "ру"), "ру", "c"),
    (None, generate_text("no id", 30), "ka", "c"),
    (None, generate_text("twice", 40), "ka", None),
    (-8, "Ünï cöde 𝔘 😀 中文 é \x00   <|endoftext|> it's İ", "ol", "d"),
    (2**62, generate_text("long", 60_000), "ka", "a"),
    (9, "x" * 20_000, None, "d"),
]
