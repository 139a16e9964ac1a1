"""Turn counted rows back into rows without putting a large count into one task.

Aggregating copies first (``groupBy(all columns).count()``) lets Spark combine them
map-side, but some outputs need one row per copy again. Expanding a count of n in one task
would recreate a hot group there, so a large count is first cut into chunks, the chunks
are spread over partitions, and each chunk expands locally. Small counts, the usual case,
expand in place without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_CHUNK = 100_000


def expand_counts(df: DataFrame, count_col: str, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Repeat each row ``count_col`` times (rows with a count below 1 vanish).

    The count column is dropped from the output.
    """
    n = F.col(count_col).cast("bigint")
    keep = [c for c in df.columns if c != count_col]
    small = df.where((n > 0) & (n <= chunk)).withColumn("_size", n)
    large = (
        df.where(n > chunk)
        .withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((n - 1) / chunk).cast("bigint"))))
        .withColumn("_size", F.least(F.lit(chunk).cast("bigint"), n - F.col("_chunk") * chunk))
        .repartition("_chunk", *keep)
        .drop("_chunk")
    )
    both = small.unionByName(large)
    out = both.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_size"))))
    return out.select(*keep)
