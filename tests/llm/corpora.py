"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Callable, Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cabstand.llm import queries
from cabstand.sources.tables import table_path
from tests.comparing import assert_same_rows

Row = tuple[int | None, str | None]

# Column names the operators use internally, added to inputs to test for name collisions.
CLASHING_NAMES = (
    "key row count spans score digest terms edits substitutes size body data offset label toxic "
    "payload original record header floor shard cell rank text_hash leads _lane"
).split()

_SYLLABLES = "ka lo mi ne su ra ti po ve da fé ño bü zi wa".split()


def random_text(num_words: int, seed: int) -> str:
    """Generate random words. In practice, texts from different seeds share no word 5-grams."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3))) for _ in range(num_words)
    )


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Apply ``num_edits`` random word replacements to ``text``."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def edge_case_rows() -> list[Row]:
    """Return rows with null ids and texts, blank and very long texts, and duplicate rows and ids."""
    return [
        (None, random_text(30, 9001)),
        (-1, None),
        (-2, ""),
        (-3, " \t\r\n"),
        (-4, "😀 é \x00 漢字 İß"),
        (-5, random_text(40_000, 9002)),
        (-6, random_text(90, 9003)),
        (-6, random_text(90, 9003)),
        (-7, random_text(90, 9004)),
        (-7, random_text(90, 9005)),
    ]


def documents(
    spark: SparkSession, rows: Iterable[Row], id_column: str = "doc_id"
) -> DataFrame:
    """Create a three-partition DataFrame from ``rows``, adding ``CLASHING_NAMES`` as null columns."""
    schema = pa.schema({id_column: pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_clashing_columns(spark.createDataFrame(table).repartition(3))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(None).cast("date") for name in CLASHING_NAMES})


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(table_path(data_dir, table_name))
    return list(zip(*(arrow_table[name].to_pylist() for name in columns)))


def assert_job_matches_sql(
    spark: SparkSession, job: Callable, data_dir: str, table_name: str
) -> None:
    connection = duckdb.connect()
    connection.read_parquet(table_path(data_dir, table_name)).create_view(table_name)
    expected = connection.sql(queries.get_reference_sql(job)).to_arrow_table()
    actual = job(spark, data_dir).toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(
        *([row.values() for row in result.to_pylist()] for result in (actual, expected))
    )
