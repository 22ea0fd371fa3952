"""Run jobs and SQL statements against one input directory, caching the job results."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from limnotrend.sources.schemas import TABLES
from limnotrend.sources.tables import table_path
from limnotrend.statements import render_statement


class Results:
    """Job result cache. Jobs on small data leave most cores idle, so several run concurrently ahead of their tests."""

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        jobs: Mapping[str, Callable[..., DataFrame]],
    ):
        self.spark = spark
        self.input_dir = input_dir
        self._jobs = jobs
        self._pool = ThreadPoolExecutor(4)
        self._started: dict[str, Future] = {}

    def start(self, names: Iterable[str]) -> None:
        for name in names:
            if name not in self._started:
                self._started[name] = self._pool.submit(self._run, name)

    def _run(self, name: str) -> pa.Table:
        return self._jobs[name](self.spark, self.input_dir).toArrow()

    def job(self, name: str) -> pa.Table:
        self.start([name])
        return self._started[name].result()

    def frame(self, name: str) -> pd.DataFrame:
        return self.job(name).to_pandas()

    def query(self, text: str, **overrides: pa.Table) -> pa.Table:
        """Run SQL in DuckDB on the input tables, reading NaN as null. ``overrides`` replaces tables by name."""
        with duckdb.connect() as connection:
            for name, columns in TABLES.items():
                if name in overrides:
                    connection.register(name, overrides[name])
                    continue
                select_exprs = [
                    (
                        f"if(isnan({column}), NULL, {column}) AS {column}"
                        if dtype == "double"
                        else column
                    )
                    for column, dtype in columns.items()
                ]
                path = table_path(self.input_dir, name)
                connection.sql(
                    f"CREATE VIEW {name} AS SELECT {', '.join(select_exprs)} FROM '{path}'"
                )
            if Path(
                documents_path := table_path(self.input_dir, "documents")
            ).is_file():
                connection.sql(f"CREATE VIEW documents AS FROM '{documents_path}'")
            return connection.sql(text).to_arrow_table()

    def sql(self, name: str, **overrides: pa.Table) -> pa.Table:
        return self.query(render_statement(name), **overrides)

    def close(self) -> None:
        self._pool.shutdown(cancel_futures=True)
