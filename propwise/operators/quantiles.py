"""Exact quantiles, percentile ranks and positions within groups of any size.

One neighborhood can hold a large share of all listings, and one price a large
share of a neighborhood, so no task may get a whole group or all rows of a value.
Equal values are counted first, which leaves one row for each. Those rows are dealt
out by ranges of group and value, each range is summed up, and the sums of the
ranges before it tell where a range begins. All results follow from these running totals.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propwise.sources.stages import settled

#: Values that each hold more than this share of all rows are looked up by broadcast; there are fewer than its inverse.
FREQUENT = 0.001


def with_running_total(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], amount: Column,
                       needed: Callable[[Column, Column, Column], Column] | None = None) -> DataFrame:
    """Add ``_before``, the sum of ``amount`` over earlier rows of the group, and ``_total``, over all of it.

    ``order`` tells all rows of a group apart. Ranges of rows for which
    ``needed(start, end, total)`` is false, given their place in the running
    total, are left out. Keys must not be null.
    """
    keys = list(keys)
    ranged = settled(df.repartitionByRange(*keys, *order).withColumn("_range", F.spark_partition_id()))
    group = Window.partitionBy(*keys)
    sums = ranged.groupBy(*keys, "_range").agg(F.sum(amount).alias("_sum"))
    starts = sums.select(*keys, "_range", "_sum", F.sum("_sum").over(group).alias("_total"),
                         (F.sum("_sum").over(group.orderBy("_range")) - F.col("_sum")).alias("_start"))
    if needed:
        starts = starts.where(needed(F.col("_start"), F.col("_start") + F.col("_sum"), F.col("_total")))
    inside = Window.partitionBy(*keys, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (ranged.join(starts.drop("_sum"), [*keys, "_range"])
            .withColumn("_before", F.col("_start") + F.sum(amount).over(inside) - amount).drop("_range", "_start"))


def _valued(df: DataFrame, keys: Sequence[str], value: str) -> Column:
    present = F.col(value).isNotNull()
    for k in keys:
        present = present & F.col(k).isNotNull()
    return present


def _counted(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c"))


def grouped_quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: Mapping[str, float]) -> DataFrame:
    """Exact interpolated quantiles of ``value`` per group.

    ``probs`` maps output column names to probabilities. Quantile q of n
    non-null values is the value at 0-based position q·(n - 1), interpolated
    linearly between its neighbours (as pandas, numpy and Spark's exact
    ``percentile`` do). Nulls are ignored. Returns one row per group with at
    least one non-null value: the keys, ``n_values`` and one column per
    probability. Rows with a null key form no group.
    """
    keys = list(keys)

    def places(p: float, total: Column) -> tuple[Column, Column]:
        return F.floor(F.lit(float(p)) * (total - 1)), F.ceil(F.lit(float(p)) * (total - 1))

    def wanted(start: Column, end: Column, total: Column) -> Column:
        found = F.lit(False)
        for p in probs.values():
            low, high = places(p, total)
            found = found | ((low < end) & (high >= start))
        return found
    rows = df.where(_valued(df, keys, value)).select(*keys, F.col(value).cast("double").alias("_v"))
    placed = with_running_total(_counted(rows, keys), keys, ["_v"], F.col("_c"), wanted)

    def quantile(p: float) -> Column:
        low, high = (F.max(F.when((at >= F.col("_before")) & (at < F.col("_before") + F.col("_c")), F.col("_v")))
                     for at in places(p, F.col("_total")))
        position = F.lit(float(p)) * (F.max("_total") - 1)
        return low + (high - low) * (position - F.floor(position))
    return placed.groupBy(*keys).agg(F.max("_total").alias("n_values"), *(quantile(p).alias(name) for name, p in probs.items())).where("n_values > 0")


def average_percent_rank(df: DataFrame, keys: Sequence[str], value: str, out: str) -> DataFrame:
    """Append ``out``: the percentile rank of ``value`` within its group.

    The rank is the average 1-based ascending rank among tied values divided
    by the number of non-null values in the group, so 10, 20, 20, 40 give
    0.25, 0.625, 0.625 and 1 (pandas ``rank(pct=True)``). Rows with a null
    value or key get null. Every input row is returned once.
    """
    by = [*keys, "_v"]
    rows = df.where(_valued(df, keys, value)).withColumn("_v", F.col(value).cast("double"))
    placed = with_running_total(_counted(rows, keys), keys, ["_v"], F.col("_c"))
    ranks = placed.select(*by, "_c", ((F.col("_before") + (F.col("_c") + 1) / 2) / F.col("_total")).alias(out))
    limit = (placed.agg(F.sum("_c")).first()[0] or 0) * FREQUENT
    frequent = F.broadcast(ranks.where(F.col("_c") > limit))
    rare = rows.join(frequent, by, "left_anti").join(ranks.where(F.col("_c") <= limit), by)
    unranked = df.where(~_valued(df, keys, value)).withColumn(out, F.lit(None).cast("double"))
    columns = [*df.columns, out]
    return rows.join(frequent, by).select(*columns).unionByName(rare.select(*columns)).unionByName(unranked)


def ordered_positions(df: DataFrame, value: str, tie: str, out: str) -> DataFrame:
    """Append ``out``: the 1-based position of each row ordered by ``value`` ascending (nulls last), then ``tie`` ascending."""
    placed = with_running_total(df, [], [F.col(value).asc_nulls_last(), F.col(tie).asc()], F.lit(1))
    return placed.withColumn(out, (F.col("_before") + 1).cast("bigint")).drop("_before", "_total")
