"""Console previews of a streaming result after each micro-batch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tessera.sources.batches import Replacement, read_batch


def preview(result: DataFrame, mode: str = "complete", rows: int = 20, checkpoint: str | None = None,
            trigger: dict | None = None) -> StreamingQuery:
    """Print the first ``rows`` rows of the result after every batch."""
    writer = (result.writeStream.format("console").outputMode(mode)
              .option("numRows", str(rows)).option("truncate", "false"))
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def keep_preview(result: DataFrame, pick: Callable[[DataFrame], DataFrame], path: str, checkpoint: str,
                 mode: str = "complete", trigger: dict | None = None) -> StreamingQuery:
    """Print the rows that ``pick`` takes of the result after every batch, and keep the newest under ``path``.

    What is printed is read from the kept rows, so both are the same.
    """
    keep = Replacement(path)

    def show(batch: DataFrame, batch_id: int) -> None:
        rows = pick(batch)
        keep(rows, batch_id)
        kept = read_batch(batch.sparkSession, path, batch_id, rows.schema)
        print(f"Batch {batch_id}")
        kept.show(kept.count(), truncate=False)

    return (result.writeStream.foreachBatch(show).outputMode(mode).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())

