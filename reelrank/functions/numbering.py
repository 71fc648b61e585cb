"""Skew-safe numbering of rows within groups.

``row_number() over (partition by g order by ...)`` sends each group to one
task.  One user can hold a tenth of all ratings, so that task would hold a
tenth of the data.  Here each larger group is cut into slices of about
``rows_per_slice`` rows along the leading (numeric) sort key; slices are
numbered in parallel, and a per-slice offset (a tiny table: one row per slice)
turns slice positions into group positions.  Other groups stay whole, which is
the plain window, and all rows are shuffled once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_ROWS_PER_SLICE = 2_000_000


def number_within_groups(df: DataFrame, group_cols: list[str], order_cols: list[Column], lead_key: Column,
                         out_col: str = "pos", size_col: str | None = None,
                         rows_per_slice: int = DEFAULT_ROWS_PER_SLICE) -> DataFrame:
    """Add ``out_col`` = 0-based position of each row within its group.

    ``order_cols`` must give a total order inside each group and must start by
    ordering ascending on ``lead_key`` (a numeric, non-null expression), which
    decides the slice.  If ``size_col`` is given, the group size is added too.
    """
    keyed = df.dropna(subset=group_cols).withColumn("_lead", lead_key)
    stats = keyed.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_lead").alias("_lo"), F.max("_lead").alias("_hi"))
    # At most one group in rows_per_slice rows is cut, so this table is tiny.
    heavy = F.broadcast(stats.where(F.col("_n") > rows_per_slice).withColumn(
        "_slices", F.ceil(F.col("_n") / F.lit(rows_per_slice))))
    width = (F.col("_hi") - F.col("_lo") + F.lit(1)).cast("double")
    slice_of = F.least(F.col("_slices") - 1,
                       F.floor((F.col("_lead") - F.col("_lo")).cast("double") * F.col("_slices") / width)).cast("long")
    counts = (keyed.join(heavy, group_cols).groupBy(*group_cols, slice_of.alias("_slice"))
              .agg(F.count(F.lit(1)).alias("_c")))
    before = Window.partitionBy(*group_cols).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = F.broadcast(counts.withColumn("_offset", F.coalesce(F.sum("_c").over(before), F.lit(0))).drop("_c"))
    sliced = (keyed.join(heavy, group_cols, "left").withColumn("_slice", F.coalesce(slice_of, F.lit(0)))
              .select(*df.columns, "_n", "_slice").repartition(*group_cols, "_slice"))
    in_slice = Window.partitionBy(*group_cols, "_slice")
    sliced = sliced.withColumn("_pos_in_slice", F.row_number().over(in_slice.orderBy(*order_cols)) - 1)
    if size_col:
        sliced = sliced.withColumn(size_col, F.coalesce("_n", F.count(F.lit(1)).over(in_slice)))
    return (sliced.join(offsets, group_cols + ["_slice"], "left")
            .withColumn(out_col, (F.coalesce("_offset", F.lit(0)) + F.col("_pos_in_slice")).cast("long"))
            .drop("_n", "_slice", "_pos_in_slice", "_offset"))


def global_index(df: DataFrame, order_cols: list[Column], out_col: str = "idx") -> DataFrame:
    """0-based position of every row in one global order, without a single-partition window.

    A range-partitioned sort orders the rows across tasks; ``zipWithIndex`` then
    numbers them from per-partition counts.
    """
    ordered = df.orderBy(*order_cols)
    schema = ordered.schema
    indexed = ordered.rdd.zipWithIndex().map(lambda pair: (*pair[0], pair[1]))
    out_schema = T.StructType(schema.fields + [T.StructField(out_col, T.LongType(), False)])
    return df.sparkSession.createDataFrame(indexed, out_schema)
