"""Bounded-memory summaries.

``heavy_hitters`` finds frequent values in one pass with a mergeable
Misra-Gries summary: each partition keeps at most ``k`` counters (pandas
batches via ``mapInPandas``), the per-partition summaries are summed per
value by a shuffle of at most ``k`` rows per partition, and a value's summed
counter undercounts its true frequency by at most ``N / (k + 1)``.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, column: str, folder: str, k: int = 2000) -> DataFrame:
    """``(value, estimate, total)`` for candidate frequent values of ``column``.

    ``estimate`` is a lower bound of the value's count within ``total / (k+1)``;
    The summaries, a few rows per partition, are written to ``folder`` so that
    the log itself is read once.  ``total`` is the number of non-NULL cells.  Every value with a count above
    ``total / (k+1)`` is among the candidates.
    """

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        seen = 0
        for batch in batches:
            values = batch["value"].dropna()
            seen += len(values)
            counters = counters.add(values.value_counts(), fill_value=0)
            if len(counters) > k:
                cut = counters.nlargest(k + 1).iloc[-1]
                counters = counters - cut
                counters = counters[counters > 0]
        out = pd.DataFrame({"value": counters.index.astype(object), "c": counters.values.astype("int64")})
        total = pd.DataFrame({"value": [None], "c": [seen]})
        yield pd.concat([out, total], ignore_index=True)

    summaries = df.select(F.col(column).cast("string").alias("value")).mapInPandas(
        summarise, "value string, c long"
    )
    summaries.write.parquet(folder)
    merged = df.sparkSession.read.parquet(folder).groupBy("value").agg(F.sum("c").alias("c"))
    total = merged.where(F.col("value").isNull()).select(F.col("c").alias("total"))
    return (
        merged.where(F.col("value").isNotNull())
        .crossJoin(F.broadcast(total))
        .select("value", F.col("c").alias("estimate"), "total")
    )
