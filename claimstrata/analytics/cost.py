"""Cost reports: trends, subtotals, highest-cost members and payment concentration."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    inline,
    isnotnull,
    lit,
    row_number,
    struct,
    try_divide,
    when,
    year,
)

from claimstrata.functions.dates import month_number
from claimstrata.functions.money import exact_sum, to_money, total
from claimstrata.operators.frames import union_by_name
from claimstrata.operators.joins import tasks_for
from claimstrata.operators.ordered import compute_block_offsets, percent_rounded_up
from claimstrata.plans.cleaning import get_dated_claims

# Maps each cost report dimension to the flag column that marks it as rolled up.
_SUBTOTAL_FLAGS = {
    "claim_month": "all_months",
    "plan_id": "all_plans",
    "member_state": "all_states",
}

# Task multiplier: a claim's ids, expanded across all grouping sets, are about this many times the size of the claim.
_SUBTOTAL_TASKS = 3

# Yearly totals are ranked in buckets of this width. Each holds at most one distinct total per cent, bounding its size.
_AMOUNT_BUCKET_WIDTH = 1000


def plan_trend(silver: DataFrame) -> DataFrame:
    """Return monthly payments per plan with prior-month, prior-year, trailing three-month and year-to-date amounts."""
    monthly = (
        silver.filter(isnotnull("claim_month"))
        .groupBy("plan_id", "claim_month")
        .agg(exact_sum("paid_amount").alias("paid"))
    )
    month_window = Window.partitionBy("plan_id").orderBy(month_number("claim_month"))
    ytd_window = Window.partitionBy("plan_id", year("claim_month")).orderBy(
        "claim_month"
    )

    def sum_paid_between(start_offset: int, end_offset: int) -> Column:
        return to_money(
            F.sum("paid").over(month_window.rangeBetween(start_offset, end_offset))
        )

    return monthly.select(
        "plan_id",
        "claim_month",
        to_money("paid").alias("total_paid_amount"),
        sum_paid_between(-1, -1).alias("previous_month_paid"),
        sum_paid_between(-12, -12).alias("previous_year_paid"),
        sum_paid_between(-2, 0).alias("trailing_3_month_paid"),
        to_money(F.sum("paid").over(ytd_window)).alias("year_to_date_paid"),
    ).withColumn(
        "year_over_year_ratio", try_divide("total_paid_amount", "previous_year_paid")
    )


def change_drivers(silver: DataFrame) -> DataFrame:
    """Decompose each plan's year-over-year growth in monthly payments into three multiplicative indexes.

    Volume is the growth in claim count. Mix is the further growth from valuing this month's procedures at last year's
    prices. Price is the residual. A procedure with no claims a year earlier is valued at this month's price.
    """
    monthly = (
        silver.filter((col("claim_status") == "PAID") & isnotnull("claim_month"))
        .groupBy("plan_id", "procedure_code", "claim_month")
        .agg(count("*").alias("claims"), exact_sum("paid_amount").alias("paid"))
        .withColumn("now", explode(lit([True, False])))
        .withColumn("claim_month", add_months("claim_month", expr("IF(now, 0, 12)")))
    )
    periods = {"before": ~col("now"), "now": col("now")}
    measures = {
        f"{name}_{period}": when(periods[period], col(name))
        for name in ("claims", "paid")
        for period in periods
    }
    at_base_prices = expr(
        "coalesce(double(paid_before) / claims_before * claims_now, double(paid_now))"
    )
    return (
        monthly.groupBy("plan_id", "procedure_code", "claim_month")
        .agg(*[F.sum(value).alias(name) for name, value in measures.items()])
        .groupBy("plan_id", "claim_month")
        .agg(
            *[
                F.sum(f"claims_{period}").alias(f"claims_{period}")
                for period in periods
            ],
            *[
                to_money(F.sum(f"paid_{period}")).alias(f"paid_{period}")
                for period in periods
            ],
            F.sum(at_base_prices).alias("paid_at_base_prices"),
        )
        .dropna(subset=["claims_before", "claims_now"])
        .selectExpr(
            "*",
            "claims_now / claims_before AS volume_index",
            "try_divide(paid_at_base_prices, paid_before * volume_index) AS mix_index",
            "try_divide(paid_now, paid_at_base_prices) AS price_index",
        )
    )


def subtotals(silver: DataFrame) -> DataFrame:
    """Build the cost report for every grouping set of month, plan and state, with exact distinct counts.

    A cube with two distinct counts would shuffle 24 copies of each claim. Instead, amounts are rolled up from the
    finest grain. Member and provider ids are deduplicated at that grain and repartitioned by id, so the eight
    grouping sets are expanded and counted within each partition. The partition count scales with the input size.
    """
    dimensions = list(_SUBTOTAL_FLAGS)
    group_cols = [*_SUBTOTAL_FLAGS.values(), *dimensions]
    base_totals = silver.groupBy(*dimensions).agg(
        count("*").alias("claims"),
        exact_sum("billed_amount").alias("billed"),
        exact_sum("paid_amount").alias("paid"),
    )
    ids = silver.selectExpr(
        *dimensions,
        "stack(2, true, provider_id, false, member_id) AS (is_provider, id)",
    )
    partition_cols = ("is_provider", "id")
    num_tasks = tasks_for(silver)
    partitioned_ids = (
        ids.distinct().repartition(_SUBTOTAL_TASKS * num_tasks, *partition_cols)
        if num_tasks
        else ids.distinct().repartition(*partition_cols)
    )
    distinct_counts = (
        partitioned_ids.select(_explode_grouping_sets(), "is_provider", "id")
        .distinct()
        .groupBy(*group_cols)
        .agg(
            count_if(~col("is_provider")).alias("members"),
            count_if("is_provider").alias("providers"),
        )
    )
    return (
        union_by_name(
            [
                base_totals.select(
                    _explode_grouping_sets(), "claims", "billed", "paid"
                ),
                distinct_counts,
            ]
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("claims").alias("total_claims"),
            F.sum("members").alias("distinct_members"),
            F.sum("providers").alias("distinct_providers"),
            to_money(F.sum("billed")).alias("total_billed_amount"),
            to_money(F.sum("paid")).alias("total_paid_amount"),
        )
    )


def _explode_grouping_sets() -> Column:
    """Return a generator column that expands a row into its eight grouping sets, with rolled-up dimensions null."""
    grouping_sets = []
    for rollup_mask in product((False, True), repeat=len(_SUBTOTAL_FLAGS)):
        rollup_by_dimension = dict(zip(_SUBTOTAL_FLAGS, rollup_mask, strict=True))
        flags = [
            lit(is_rolled_up).alias(_SUBTOTAL_FLAGS[name])
            for name, is_rolled_up in rollup_by_dimension.items()
        ]
        values = [
            when(lit(not is_rolled_up), col(name)).alias(name)
            for name, is_rolled_up in rollup_by_dimension.items()
        ]
        grouping_sets.append(struct(*flags, *values))
    return inline(array(*grouping_sets))


def top_members(silver: DataFrame, per_plan: int = 25) -> DataFrame:
    """Return the highest-cost members per plan and year. Each task shuffles only its local top N for ranking."""
    totals = (
        silver.filter(isnotnull("service_date"))
        .groupBy("plan_id", year("service_date").alias("service_year"), "member_id")
        .agg(
            count("*").alias("claim_count"),
            count_if("is_high_cost_claim").alias("high_cost_claim_count"),
            total("paid_amount").alias("total_paid_amount"),
        )
    )
    rank_window = Window.partitionBy("plan_id", "service_year").orderBy(
        desc("total_paid_amount"), "member_id"
    )
    ranked = totals.withColumn("cost_rank", row_number().over(rank_window)).filter(
        col("cost_rank") <= per_plan
    )
    return ranked.select("plan_id", "service_year", "cost_rank", *totals.columns[2:])


def concentration(
    claims: DataFrame, percents: Sequence[int] = (1, 5, 10, 20, 50, 100)
) -> DataFrame:
    """Compute exact yearly payments for the top N percent of members by cost, without sorting a year in one task.

    Members with equal totals are aggregated together, and only the buckets that contain a cut-off are sorted.
    """
    paid_distribution = (
        get_dated_claims(claims)
        .groupBy(year("service_date").alias("service_year"), "member_id")
        .agg(F.round(exact_sum("paid_amount"), 2).alias("level"))
        .groupBy("service_year", "level")
        .agg(count("*").alias("members"))
        .withColumns(
            {
                "block": -floor(col("level") / _AMOUNT_BUCKET_WIDTH),
                "paid": expr("level * members"),
            }
        )
    )
    cut_offs = (
        compute_block_offsets(
            paid_distribution,
            ["service_year"],
            "block",
            {"members": col("members"), "paid": col("paid")},
        )
        .withColumn("top_percent", explode(lit(list(percents))))
        .withColumn(
            "member_count",
            percent_rounded_up(col("members_overall"), col("top_percent")),
        )
        .filter(
            "members_before < member_count AND member_count <= members_before + members_within"
        )
    )
    bucket_window = Window.partitionBy("service_year", "top_percent").orderBy(
        desc("level")
    )
    excess_members = (
        col("members_before")
        + F.sum("members").over(bucket_window)
        - col("member_count")
    )
    return (
        paid_distribution.join(cut_offs, ["service_year", "block"])
        .withColumns(
            {
                "surplus": excess_members,
                "paid_so_far": col("paid_before") + F.sum("paid").over(bucket_window),
            }
        )
        .filter("0 <= surplus AND surplus < members")
        .withColumn("top_paid", expr("paid_so_far - surplus * level"))
        .select(
            "service_year",
            "top_percent",
            "member_count",
            to_money("top_paid").alias("total_paid_amount"),
            to_money("level").alias("lowest_member_paid"),
            try_divide(col("top_paid").cast("double"), "paid_overall").alias(
                "paid_share"
            ),
        )
    )
