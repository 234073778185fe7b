"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import os
import random
import re
import string
import zlib
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from coterie.llm.vocabulary import DEFAULT_MODEL
from tests.support import get_data_dir, create_df

SCHEMA = "doc_id bigint, text string, source string"
# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row group row_key head suspects shown id key size count rank score n_tokens copies ids spans "
    "position variant draw digest fingerprint is_toxic toxic serial cell most extra _route a.b"
).split()
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


def assign_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


def tokenize(text: str | None, *, lower: bool = False) -> list[str]:
    text = text or ""
    return re.findall(
        r"[^\x20\x09-\x0D]+", text.translate(ASCII_LOWER) if lower else text
    )


def random_words(rng: random.Random, count: int, vocab_size: int = 5000) -> list[str]:
    """Sample words of two to four syllables uniformly from a vocabulary of ``vocab_size``."""
    syllables = "ba de fi go hu ka le mi no pu ra se ti vo zu".split()
    word_ids = (rng.randrange(vocab_size) + len(syllables) for _ in range(count))
    return [
        "".join(syllables[n // 15**k % 15] for k in range(4) if n >= 15**k)
        for n in word_ids
    ]


def edge_case_rows() -> list[tuple]:
    """Return rows with nulls in every column, empty and very long texts, duplicate rows and ids."""
    rng = random.Random(7)
    passage, other_passage = (" ".join(random_words(rng, 60)) for _ in range(2))
    return [
        (1, passage, "a"),
        (1, passage, "a"),
        (2, passage.upper(), "b"),
        (3, None, "a"),
        (4, "", None),
        (5, " \t\r\n\v\f", "c"),
        (6, "één wórd \x00 ▁ 😀 <s>", "é"),
        (7, other_passage, None),
        (7, "the same id with another text", "b"),
        (None, passage + " and an end", "b"),
        (None, None, None),
        (-(2**63), " ".join(random_words(rng, 30_000)) + "\n" + other_passage, "a"),
        (2**62, "x" * 40_000, "Z"),
        (8, "again " * 3000, "Z"),
    ]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a multi-partition DataFrame from rows of id, text and optional source."""
    return create_df(spark, [(*row, "a")[:3] for row in rows], SCHEMA).repartition(3)


def edge_case_documents(spark: SparkSession) -> DataFrame:
    extra_columns = (lit(f"kept {name}").alias(name) for name in CONFLICTING_COLUMNS)
    return documents(spark, edge_case_rows()).select("*", *extra_columns)


def generated_rows(table: str, *columns: str, scale: str = "sf0.01") -> list[tuple]:
    arrow_table = pq.read_table(
        f"{get_data_dir(scale)}/{table}.parquet", columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))


def assert_passed_through(result: DataFrame, docs: DataFrame) -> list[tuple]:
    """Assert that the ``edge_case_documents`` columns are unchanged, and return the first three."""
    rows = result.collect()
    assert result.dtypes == docs.dtypes
    assert all(
        list(row[3:]) == [f"kept {name}" for name in CONFLICTING_COLUMNS]
        for row in rows
    )
    return [row[:3] for row in rows]
