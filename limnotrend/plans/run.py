"""The context of a job run: input and output locations, and the results already materialised."""

import hashlib
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import Future
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from limnotrend import __version__
from limnotrend.cluster import Result, run_concurrently, new_scratch_path
from limnotrend.operators.joins import append_labelled
from limnotrend.plans.method import PUBLISHED, Method
from limnotrend.sources import folders
from limnotrend.sources.csv_output import csv_writer
from limnotrend.sources.outputs import Output, filter_accepted
from limnotrend.sources.tables import read_table, table_path

Build = Callable[[], DataFrame]


class Run:
    """Writes Parquet tables to ``<output_dir>/tables/<name>`` and CSV files to ``<output_dir>/deliveries/<name>``.

    An output that declares its input tables in ``made_from`` is tagged with a hash of their fingerprints
    and the method, and is reused until either changes. Setting ``made_from`` for the whole run makes
    it resumable and also materialises every intermediate step.

    A run is thread-safe: the first thread to request a table writes it while the others block.
    """

    # Whether the lake sheets are already cleaned and merged, as by ``ingest.land_and_merge_sheets``, rather than raw.
    has_folded_sheets = False

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        output_dir: str | None = None,
        method: Method = PUBLISHED,
        made_from: Sequence[str] = (),
    ):
        self.spark = spark
        self.input_dir = input_dir
        self.method = method
        self.output_dir = output_dir or new_scratch_path(spark, "run")
        self._made_from = made_from
        self._reusable = output_dir is not None
        self._made: dict[tuple[str, str], Future] = {}

    def input(self, name: str) -> DataFrame:
        """Return an input table, loading it once per run."""
        return self._once("input", name, lambda: self.load_input(name))

    def load_input(self, name: str) -> DataFrame:
        """Read an input table and validate it against its declared schema."""
        return read_table(self.spark, self.input_dir, name)

    def input_paths(self, name: str) -> Sequence[str]:
        """Return the source files or directories of an input table."""
        return [table_path(self.input_dir, name)]

    def inputs(self, names: Sequence[str]) -> list[DataFrame]:
        """Load several input tables, listing their files and validating their schemas concurrently."""
        return run_concurrently(
            self.spark, [partial(self.input, name) for name in names]
        )

    def table_output(self, name: str) -> Output:
        """Return the output location of one of this run's tables."""
        return Output(self.spark, f"{self.output_dir}/tables/{name}")

    def delivery_output(self, name: str) -> Output:
        """Return the output location of one of this run's CSV deliveries."""
        return Output(self.spark, f"{self.output_dir}/deliveries/{name}")

    def table(
        self, name: str, build: Build, made_from: Sequence[str] = ()
    ) -> DataFrame:
        """Materialise a table at most once per run, and return the stored rows."""
        output = self.table_output(name)
        tag = self._tag(made_from)
        return self._once(
            "table",
            name,
            lambda: (
                output.read_table()
                if output.has(tag)
                else output.write_table(build(), tag)
            ),
        )

    def step(self, name: str, build: Build, made_from: Sequence[str] = ()) -> DataFrame:
        """Return an intermediate result: its table if it is or will be materialised, otherwise its lazy plan."""
        use_table = (
            self._made_from
            or ("table", name) in self._made
            or self.table_output(name).has(self._tag(made_from))
        )
        return self.table(name, build, made_from) if use_table else build()

    def side_by_side(self, label_col: str, builders: Mapping[str, Build]) -> DataFrame:
        """Build several DataFrames concurrently and union them, recording their names in ``label_col``."""
        return append_labelled(
            label_col,
            dict(
                zip(
                    builders,
                    run_concurrently(self.spark, builders.values()),
                    strict=True,
                )
            ),
        )

    def land(self, name: str, df: DataFrame) -> DataFrame:
        """Write newly ingested rows, including quarantined ones, and return the accepted rows."""
        return filter_accepted(self.table_output(name).land(df, tag=self._tag()))

    def publish(
        self,
        name: str,
        df: DataFrame,
        headers: Mapping[str, str] | None = None,
        byte_order_mark: bool = False,
    ) -> None:
        """Write a CSV delivery, replacing any earlier one with the same name."""
        self.delivery_output(name).write(
            csv_writer(df, headers, byte_order_mark), tag=self._tag()
        )

    def _once(self, kind: str, name: str, compute: Callable[[], Result]) -> Result:
        future: Future = Future()
        if self._made.setdefault((kind, name), future) is future:
            try:
                future.set_result(compute())
            except BaseException as error:
                future.set_exception(error)
        return self._made[kind, name].result()

    def _signature(self, name: str) -> list[str]:
        paths = self.input_paths(name)
        return [
            self._once(
                "signature", path, partial(folders.fingerprint_path, self.spark, path)
            )
            for path in paths
        ]

    def _tag(self, made_from: Sequence[str] = ()) -> str:
        input_names = made_from or self._made_from
        if not input_names or not self._reusable:
            return ""
        return hashlib.sha256(
            repr(
                [__version__, self.method, *map(self._signature, input_names)]
            ).encode()
        ).hexdigest()[:12]
