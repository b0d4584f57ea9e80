"""Consecutive numbering of a whole table in a stated order, without a single-partition pass.

The rows are range-partitioned and sorted on the order columns, each row
notes its partition and index within it, and the result is cut from its
lineage (``checkpoint`` into the session's shared checkpoint folder) so the
counting pass and the numbering pass see the same rows.  Per-partition counts
-- one row per partition, a bound set by the partition count and not by the
data -- give each partition its starting offset through a broadcast join.

Range partitioning splits on sampled quantiles of the full order key plus a
per-row tie-breaker, so even a hot group of rows equal in every order column
(a third of the table, say) is spread across partitions instead of landing in
one task.  Rows equal in every order column may take their positions in
either order, so the tie-breaker changes no defined result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattflow.session import storage_root

_INDEX_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def number_rows(df: DataFrame, order: Sequence[Column | str], first_id, name: str = "new_id",
                partitions: int | None = None) -> DataFrame:
    """Add ``name`` = ``first_id + position - 1`` with positions 1, 2, ... in ``order``.

    ``first_id`` is an int or a one-row DataFrame with a ``first_id`` column
    (for example ``max(id) + 1`` computed by Spark); only that scalar reaches
    the driver.  Rows equal in every order column may take their positions
    in either order.
    """
    if isinstance(first_id, DataFrame):
        first_id = first_id.select("first_id").first()["first_id"]
    spark = df.sparkSession
    storage_root(spark)  # makes sure a checkpoint folder is set
    order = [F.col(c) if isinstance(c, str) else c for c in order]
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The input position breaks ties; a retried map task recomputes it, and
    # Spark reruns the consumers of a shuffle whose keys are not deterministic.
    staged = df.withColumn("_tie", F.monotonically_increasing_id())
    keys = [*order, F.col("_tie")]
    ranged = (staged.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
              .drop("_tie")
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_local", F.monotonically_increasing_id()
                          - F.shiftleft(F.col("_part").cast("bigint"), _INDEX_BITS)))
    ranged = ranged.checkpoint(eager=True)
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    offsets = offsets.fillna(0, subset=["_offset"])
    base = F.lit(int(first_id))
    numbered = ranged.join(F.broadcast(offsets), "_part", "inner")
    return (numbered.withColumn(name, base + F.col("_offset") + F.col("_local"))
            .drop("_part", "_local", "_offset"))
