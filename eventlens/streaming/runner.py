"""Running streams to completion into durable folders.

Every run keeps its progress in a checkpoint folder; outputs are written per micro-batch with
the batch id in the path and replaced on replay, so a restarted query neither loses nor
repeats rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def run_to_folder(stream: DataFrame, out_dir: str, checkpoint: str,
                  output_mode: str = "append", fmt: str = "parquet",
                  available_now: bool = True) -> None:
    """Write a stream to a file sink until the available input is processed.

    The file sink commits each batch atomically through its own log, so it is exactly once.
    """
    writer = (stream.writeStream.format(fmt).option("path", out_dir)
              .option("checkpointLocation", checkpoint).outputMode(output_mode))
    if available_now:
        writer = writer.trigger(availableNow=True)
    writer.start().awaitTermination()


def run_batches(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
                output_mode: str = "append", available_now: bool = True) -> None:
    """Hand each micro-batch to ``handle(batch, batch_id)`` until the input is processed.

    ``handle`` must be idempotent per batch id (for example overwrite ``.../batch=<id>``),
    which turns the at-least-once callback into exactly-once output.
    """
    writer = (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
              .outputMode(output_mode))
    if available_now:
        writer = writer.trigger(availableNow=True)
    writer.start().awaitTermination()


def batch_path(folder: str, batch_id: int) -> str:
    return f"{folder}/batch={batch_id}"


def write_batch(df: DataFrame, folder: str, batch_id: int, fmt: str = "parquet") -> None:
    """Replace one micro-batch's output folder (idempotent on replay)."""
    df.write.mode("overwrite").format(fmt).save(batch_path(folder, batch_id))
