"""Cost reports for finance and actuaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimstrata.analytics import cost, relativities, reserving, sketches
from claimstrata.queries.book import InputDataset


def plan_cost_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly cost per plan with month-over-month, year-over-year and year-to-date metrics."""
    return cost.plan_trend(InputDataset(spark, data_dir).silver)


def cost_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each plan's year-over-year change in monthly cost into volume, procedure mix and price effects."""
    return cost.change_drivers(InputDataset(spark, data_dir).silver)


def cost_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all cost report subtotals, including exact distinct counts, which cannot be rolled up from gold."""
    return cost.subtotals(InputDataset(spark, data_dir).silver)


def top_cost_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 members by cost for each plan and year."""
    return cost.top_members(InputDataset(spark, data_dir).silver)


def cost_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of annual payments attributable to the highest-cost members."""
    return cost.concentration(InputDataset(spark, data_dir).table("claims"))


def cost_relativities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the relative effect of each plan, member state and specialty on the paid amount per claim."""
    return relativities.relativities(InputDataset(spark, data_dir).silver)


def claim_lag_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate claims and payments by service month and lag in months."""
    return reserving.lag_triangle(InputDataset(spark, data_dir).table("claims"))


def unreported_cost_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chain-ladder estimates of ultimate payments per service month, including unreported claims (IBNR)."""
    return reserving.chain_ladder(InputDataset(spark, data_dir).table("claims"))


def approx_distinct_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly sketches and roll them up into approximate distinct members and providers per plan and period."""
    dataset = InputDataset(spark, data_dir)
    table = dataset.new_lake().table("gold", "reach_sketches", summary=True)
    table.overwrite(sketches.monthly_sketches(dataset.silver))
    return sketches.distinct_by_period(table.read())


def approx_paid_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate paid amount percentiles by specialty and year to help evaluate the high-cost threshold."""
    return sketches.paid_percentiles(InputDataset(spark, data_dir).silver)


def approx_frequent_code_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find diagnosis and procedure code pairs that appear on at least 0.1% of claims."""
    return sketches.frequent_code_pairs(InputDataset(spark, data_dir).table("claims"))
