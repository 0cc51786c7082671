"""Test helpers for generating synthetic documents and querying corpus tables with DuckDB."""

import os
import random
from pathlib import Path

import duckdb
import pytest

from fitloom.runtime import create_local_dataframe

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"

# Synthetic edge cases that commonly break text processing.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "  two  spaces   and more    ",
    "no\u00a0break zero\u200bwidth next\x85line unit\x1fseparator nul\x00l",
    "Ünïcödé e\u0301 \u0301 İstanbul ΟΔΥΣΣΕΥΣ straße",
    "日本語のテキスト 한국어 😀😀 \U0010fffd",
    "it's 12345, isn't it?! <|endoftext|> <s></s><unk> <0x0A> ▁mark▁▁",
    "a" * 3_000,
]
# Column names that operators use internally.
CONFLICTING_COLUMN_NAMES = "size count row kept score recipe taken shard listed node message payload vector _salt".split()


def generate_text(seed, num_words):
    rng = random.Random(seed)
    syllables = ["ba", "ne", "ti", "lo", "mu", "ster", "ing", "ré", "the", "on"]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return " ".join(
        word + rng.choice(["", "", "", "", "", "", ",", "."]) for word in words
    )


def documents(spark, rows, schema=DOCUMENTS_SCHEMA):
    """Create a DataFrame in at most two partitions, with extra columns to expose name collisions."""
    return (
        create_local_dataframe(spark, rows, schema)
        .coalesce(2)
        .selectExpr("*", *[f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES])
    )


def make_numbered_documents(spark, texts, *extra_rows):
    return documents(
        spark,
        [*((doc_id, text, None) for doc_id, text in enumerate(texts)), *extra_rows],
    )


def store(df, data_dir, name):
    df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def duck(data_dir, table_name, query):
    path = Path(data_dir, f"{table_name}.parquet")
    with duckdb.connect() as connection:
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table_name)
        result = connection.sql(query)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def tokenizer_file(name):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(f"set TOKENIZER_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
