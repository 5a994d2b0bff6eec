"""Small test inputs for the corpus operators. All texts are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = "ba den fi gor hu lan me nor pi qua ros tel vi wun".split()


def generate_prose(
    seed: int, num_words: int = 120, syllables: list[str] = SYLLABLES
) -> str:
    """Generate sentences of random pseudo-words, with about forty words per line."""
    rng = random.Random(seed)
    text = ""
    for index in range(num_words):
        word = "".join(rng.choices(syllables, k=rng.randint(1, 4)))
        text += word.capitalize() if index % 10 == 0 else word
        text += ".\n" if index % 40 == 39 else ". " if index % 10 == 9 else " "
    return text.strip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "One",
    "two WORDS",
    "It's 2024 and we're   here;\n\n\nthey'll 'go' \r\n ",
    "é É \u0085x  　 y\x1c z\x00z İ ſ K ﻿",
    "😀 日本語のテキスト👨‍👩‍👧 नमस्ते दुनिया",
    "<|endoftext|> #*$%&|<> 1234567890 ...",
    "a b c a b c a b\nsame\n \nsame\n \nsame \nsame\r",
    "x" * 5000,
    generate_prose(0, 180_000),
]

_FUZZ_FRAGMENTS = [
    *"aAzZé日😀'stlm019 \t\n\r.,-_\x00\x1c\x85\xa0  　àɀ",
    "'ll",
    "  ",
    " the",
]


def generate_fuzz_text(rng: random.Random, max_fragments: int) -> str:
    """Generate random text in which any two character classes can be adjacent."""
    return "".join(rng.choices(_FUZZ_FRAGMENTS, k=rng.randint(0, max_fragments)))


def table(spark: SparkSession, rows: Iterable[tuple], schema_ddl: str) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, "doc_id long, text string")


def make_benchmark_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, "item_id long, text string")
