"""DataFrame helpers: output shaping and skew-safe running totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from joinery.schema import columns


def conform(df: DataFrame, ddl: str) -> DataFrame:
    """Select the columns of ``ddl`` in order, cast to their declared types."""
    fields = columns(ddl).fields
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in fields])


def cut(df: DataFrame, by: Column | None = None) -> DataFrame:
    """Materialise df as a table in the shared work folder and continue from that table.

    Used where one computed frame feeds several outputs (a report, new tables, rejections):
    it is computed once, and a lost executor re-reads the written files instead of replaying
    the plan.  With ``by``, rows where it differs go to different files, so that a read of some of
    them skips the others.
    """
    from joinery.session import new_output_dir

    path = new_output_dir(df.sparkSession, "intermediate")
    if by is None:
        df.write.parquet(path)
        return df.sparkSession.read.parquet(path)
    df.withColumn("_file", by).write.partitionBy("_file").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).drop("_file")


def running_total(df: DataFrame, key: str, order: str, value: Column | str, out: str,
                  inclusive: bool = False, slices: int | None = None,
                  ties: tuple[str, ...] = ()) -> DataFrame:
    """Add ``out``: per ``key``, the sum of ``value`` over rows earlier in ``order``.

    Rows with the same ``order`` follow each other by the columns of ``ties``.

    A plain window partitioned by ``key`` would put a hot key (say one product with a third of
    all requests) into one task.  Instead the ``order`` range is cut into ``slices`` slices:
    running sums are taken within each (key, slice), slice totals are summed per key (a small
    frame: at most ``slices`` rows per key), and the two are added.  The large frame is
    shuffled once, on (key, slice), which the window and the join share.
    """
    spark = df.sparkSession
    if slices is None:
        slices = max(1, 2 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    value_col = F.coalesce(F.col(value) if isinstance(value, str) else value, F.lit(0))
    bounds = df.agg(F.min(order).alias("lo"), F.max(order).alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    if lo is None:
        return df.withColumn(out, F.lit(0).cast("long") if inclusive else F.lit(0))
    width = max(1, (int(hi) - int(lo)) // slices + 1)
    tagged = df.withColumn("_v", value_col).withColumn(
        "_slice", F.floor((F.col(order) - F.lit(int(lo))) / F.lit(width)).cast("long"))
    tagged = tagged.repartition(key, "_slice")
    frame_end = Window.currentRow if inclusive else -1
    within = Window.partitionBy(key, "_slice").orderBy(order, *ties).rowsBetween(
        Window.unboundedPreceding, frame_end)
    tagged = tagged.withColumn("_within", F.coalesce(F.sum("_v").over(within), F.lit(0)))
    totals = tagged.groupBy(key, "_slice").agg(F.sum("_v").alias("_t"))
    before = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(key, "_slice", F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_b"))
    joined = tagged.join(totals, [key, "_slice"], "left")
    return joined.withColumn(out, F.col("_within") + F.coalesce(F.col("_b"), F.lit(0))).drop(
        "_v", "_slice", "_within", "_b")
