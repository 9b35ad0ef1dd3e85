"""Ordered window operations over groups that may be far too large for a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
)

from claimstrata.operators.joins import apply_by_key_skew
from claimstrata.sources.scratch import ScratchDir

# For sampling, each stratum is split into 4,096 blocks by the high bits of the hash.
_SAMPLE_BLOCK_BITS = 12


def with_previous(
    df: DataFrame, group_col: str, order_by: Sequence[str], scratch: ScratchDir
) -> DataFrame:
    """Return the distinct (`group_col`, `order_by`) rows, each with its in-group predecessor as the struct `previous`.

    This is a skew-aware `lag` that avoids processing a hot group in a single task.
    """
    sort_key = struct(*order_by)

    def lag_with_window(regular_rows: DataFrame) -> DataFrame:
        lagged = regular_rows.withColumn(
            "previous",
            lag(sort_key).over(Window.partitionBy(group_col).orderBy(*order_by)),
        )
        return lagged.filter(~sort_key.eqNullSafe(col("previous")))

    def lag_across_ranges(hot_rows: DataFrame) -> DataFrame:
        return _previous_across_ranges(
            hot_rows.distinct(), group_col, order_by, scratch
        )

    return apply_by_key_skew(
        df.select(group_col, *order_by), group_col, lag_with_window, lag_across_ranges
    )


def _previous_across_ranges(
    df: DataFrame, group_col: str, order_by: Sequence[str], scratch: ScratchDir
) -> DataFrame:
    """Compute `lag` within evenly sized range partitions, then resolve the boundaries from their first and last rows."""
    sort_key = struct(*order_by)
    range_window = Window.partitionBy("_range", group_col).orderBy(*order_by)
    partitioned = df.repartitionByRange(group_col, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    # Range boundaries are sampled, so materialize the result to give both reads below the same partitioning.
    lagged = scratch.keep(
        partitioned.withColumns(
            {
                "previous": lag(sort_key).over(range_window),
                "_is_last": lead("_range").over(range_window).isNull(),
            }
        )
    )
    is_first = isnull("previous")
    boundary_rows = (
        lagged.filter(is_first | col("_is_last"))
        .withColumn(
            "_across",
            lag(sort_key).over(Window.partitionBy(group_col).orderBy(*order_by)),
        )
        .filter(is_first)
        .select(*df.columns, col("_across").alias("previous"))
    )
    return lagged.filter(~is_first).select(*df.columns, "previous").union(boundary_rows)


def compute_block_offsets(
    df: DataFrame,
    group_cols: Sequence[str],
    block_col: str,
    measures: Mapping[str, Column],
) -> DataFrame:
    """Compute the first phase of a running total over large groups that are split into ordered blocks.

    Returns one row per block, summing each measure over the block (`NAME_within`), the group's preceding blocks
    (`NAME_before`) and the whole group (`NAME_overall`). A window within each block completes the running total,
    and only has to run on the blocks of interest.
    """
    block_totals = df.groupBy(*group_cols, block_col).agg(
        *[F.sum(value).alias(name) for name, value in measures.items()]
    )
    running_window = Window.partitionBy(*group_cols).orderBy(block_col)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return block_totals.select(
        *group_cols,
        block_col,
        *[col(name).alias(f"{name}_within") for name in measures],
        *[
            (F.sum(name).over(running_window) - col(name)).alias(f"{name}_before")
            for name in measures
        ],
        *[F.sum(name).over(full_window).alias(f"{name}_overall") for name in measures],
    )


def percent_rounded_up(count: Column, percent: Column) -> Column:
    """Compute `ceil(count * percent / 100)` for a whole-number percentage, using integer arithmetic."""
    return call_function("div", count * percent + 99, lit(100))


def stratified_sample(
    df: DataFrame, strata: Sequence[str], unit_col: str, percent: Column, seed: int
) -> DataFrame:
    """Sample exactly `percent` of each stratum's distinct units, rounded up, and include the `stratum_size`.

    The units with the smallest hashes are selected, which gives each the same probability and is independent of row
    order and partitioning. `percent` may reference the strata columns.
    """
    units = df.select(struct(*strata).alias("stratum"), unit_col).distinct()
    units = units.withColumn("draw", xxhash64(lit(seed), unit_col, "stratum"))
    units = units.withColumn("block", shiftright("draw", 64 - _SAMPLE_BLOCK_BITS))
    block_quotas = (
        compute_block_offsets(units, ["stratum"], "block", {"units": lit(1)})
        .select("*", "stratum.*")
        .withColumn(
            "wanted",
            percent_rounded_up(col("units_overall"), percent) - col("units_before"),
        )
        .filter("wanted > 0")
    )
    block_window = Window.partitionBy("stratum", "block").orderBy("draw", unit_col)
    return (
        units.join(block_quotas, ["stratum", "block"])
        .withColumn("place", row_number().over(block_window))
        .filter("place <= wanted")
        .select(*strata, unit_col, col("units_overall").alias("stratum_size"))
    )
