"""Run a streaming query until all available data has been processed."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from limnotrend.plans.run import Run

FILES_PER_BATCH = 10_000


def process_pending_batches(
    run: Run,
    name: str,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Call ``write_batch`` with each pending micro-batch and its batch number.

    On restart, Spark replays an unfinished batch with the same number, so ``write_batch`` must be idempotent.
    """
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{run.output_dir}/streams/{name}"
    )
    writer.trigger(availableNow=True).foreachBatch(
        write_batch
    ).start().awaitTermination()
