"""Helpers for building small test corpora. All languages and texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from claimstrata.operators.frames import create_literal_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

SYLLABLES = {
    "ka": ["ka", "ki", "ru", "to", "mi", "na", "shi", "yo"],
    "vo": ["vor", "zh", "sk", "ov", "dra", "yn", "pl", "ets"],
    "él": ["él", "eau", "qu", "oi", "ç", "ent", "lu", "gn"],
}

# Column names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = (
    "id",
    "row",
    "node",
    "root",
    "digest",
    "witness",
    "copies",
    "count",
    "score",
    "Spans",
    "n_words",
    "n_tokens",
    "kept",
    "lines",
    "matches",
    "name",
    "place",
    "range",
    "position",
    "draw",
    "label",
    "payload",
    "length",
    "class",
    "_salt",
    "_origin",
    "a.b",
)

EDGE_CASE_TEXTS = [None, "", " \t\n", "12 34 !!", "x", "ÄRGER İ \U0001f600 a\x00b"]


def prose(chance: random.Random, words: int, lang: str = "ka") -> str:
    """Generate text from random words of one to four syllables."""
    return " ".join(
        "".join(chance.choices(SYLLABLES[lang], k=chance.randint(1, 4)))
        for _ in range(words)
    )


def junk(chance: random.Random, words: int, lang: str = "ka") -> str:
    """Generate low-quality text with all caps, symbols or repetition."""
    clean_words = prose(chance, words, lang).split()
    noisy_variants = [
        [f"{word.upper()}!!" for word in clean_words],
        [f"{word}$$$" for word in clean_words],
        clean_words[:2] * (words // 2),
    ]
    return " ".join(chance.choice(noisy_variants))


def replace_random_words(chance: random.Random, text: str, num_edits: int) -> str:
    """Return the text with `num_edits` randomly chosen words replaced."""
    words = text.split()
    for index in chance.sample(range(len(words)), num_edits):
        words[index] = f"edit{chance.randrange(10**6)}"
    return " ".join(words)


def create_documents_df(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its `doc_id`."""
    return create_literal_df(spark, list(enumerate(texts)), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each name in `CONFLICTING_COLUMNS`."""
    return df.select("*", *[lit("mine").alias(name) for name in CONFLICTING_COLUMNS])


def write_tables(
    spark: SparkSession, folder: Path, **tables: tuple[str, Sequence[Sequence]]
) -> str:
    """Write each table, given as a (schema, rows) pair, to `folder` as Parquet."""
    for name, (schema, rows) in tables.items():
        create_literal_df(spark, rows, schema).coalesce(3).write.parquet(
            str(folder / f"{name}.parquet")
        )
    return str(folder)


def run_corpus_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()
