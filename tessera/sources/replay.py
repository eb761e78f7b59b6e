"""Replay stored tables as streams that arrive in the order of a time column.

A stored table keeps no order of arrival, and a stream of its files takes them in the order in
which they were written. Here the rows are cut into waves at fixed times, and each wave is
written into a landing folder before a stream consumes it. The rows within a wave, and the
files they come from, may be in any order.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def landed_waves(tables: dict[str, DataFrame], time: str, folder: str, waves: int = 3) -> Iterator[int]:
    """Write each table's rows into ``<folder>/<name>.parquet``, one wave after the other.

    Yields after every wave, so the caller can run its streams over what has landed. All tables
    are cut at the same values of their column ``time``, and rows with equal times land together.
    """
    micros = F.unix_micros(time)
    share = [i / waves for i in range(1, waves)]
    first = next(iter(tables.values()))
    cuts = sorted(set(first.agg(F.percentile_approx(micros, share)).first()[0] or [])) if share else []
    for wave, (after, upto) in enumerate(zip([None, *cuts], [*cuts, None])):
        for name, rows in tables.items():
            if after is not None:
                rows = rows.where(micros > after)
            if upto is not None:
                rows = rows.where(micros <= upto)
            rows.write.mode("append").parquet(f"{folder}/{name}.parquet")
        yield wave
