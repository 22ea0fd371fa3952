"""Small corpora and helpers for the corpus operator tests. All texts are synthetic."""

import contextlib
import random
from collections.abc import Iterable, Iterator

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limnotrend.llm.statements import load_sql_statement

# Column names that the operators use internally.
COLLIDING_COLUMNS = (
    "row",
    "digest",
    "kept",
    "size",
    "position",
    "content",
    "ids",
    "score",
    "fingerprint",
    "copies",
    "a.b",
)

EDGE_CASE_TEXTS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "One"),
    (4, "One"),
    (4, "another text under the same id"),
    (None, "a text without an id"),
    (-5, "Ünïcödé ΣΑΣ 漢字  🙂 é \x00 end."),
    (6, "It's <|endoftext|> here,\n\n  twice:  <|endoftext|>"),
    (7, "a long text, of many words. " * 8000),
    (8, "x" * 20_000),
]


def generate_text(seed: int, n_words: int) -> str:
    """Generate a text of ``n_words`` words built from random syllables."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ter", "an", "su", "ve", "or", "ni", "pa"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def make_documents(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a three-partition DataFrame with extra columns whose names collide with the operators' internal columns."""
    df = spark.createDataFrame(spark.sparkContext.parallelize(list(rows), 3), schema)
    return df.select(
        "*",
        *[
            F.lit("extra").alias(name)
            for name in COLLIDING_COLUMNS
            if name not in df.columns
        ],
    )


def read_table_rows(input_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{input_dir}/{name}.parquet").to_pylist()


def run_sql_statement(name: str, input_dir: str) -> pa.Table:
    """Run the named SQL statement in DuckDB and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.sql(f"CREATE VIEW {table} AS FROM '{input_dir}/{table}.parquet'")
        return connection.sql(load_sql_statement(name)).to_arrow_table()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextlib.contextmanager
def override_spark_conf(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)
