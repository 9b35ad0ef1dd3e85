"""The three monthly summaries of the silver claims.

Each groups by `claim_month` first, so a run can recompute one month without reading the others.
The results are not sorted: sorting before a partitioned write adds a shuffle with no benefit to readers.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if

from claimstrata.functions import money
from claimstrata.operators.frames import union_by_name
from claimstrata.schemas import TABLE_COLUMNS

METRICS = "claim_quality_metrics"
MONTHLY_COST = "monthly_cost_by_plan_state"
PROVIDER_SUMMARY = "provider_specialty_summary"
GOLD_TABLES = (MONTHLY_COST, PROVIDER_SUMMARY)

# Silver columns required by the gold reports.
GOLD_INPUTS = (
    *(
        "claim_month",
        "plan_id",
        "member_id",
        "member_state",
        "provider_id",
        "provider_specialty",
        "provider_state",
    ),
    *(
        "billed_amount",
        "paid_amount",
        "patient_responsibility",
        "is_high_cost_claim",
        "last_touched_at",
    ),
)

# Each measure is defined once to keep it consistent across tables.
MEASURES: dict[str, Callable[[], Column]] = {
    "claim_count": lambda: count("*"),
    "total_claims": lambda: count("*"),
    "distinct_members": lambda: count_distinct("member_id"),
    "distinct_providers": lambda: count_distinct("provider_id"),
    "total_billed_amount": lambda: money.total("billed_amount"),
    "total_paid_amount": lambda: money.total("paid_amount"),
    "average_paid_amount": lambda: money.mean("paid_amount"),
    "average_patient_responsibility": lambda: money.mean("patient_responsibility"),
    "paid_to_billed_ratio": lambda: money.ratio(
        "total_paid_amount", "total_billed_amount"
    ),
    "high_cost_claim_count": lambda: count_if("is_high_cost_claim"),
    "source_max_last_touched_at": lambda: F.max("last_touched_at"),
}

_DISTINCT_COUNTS = ("distinct_members", "distinct_providers")


@cache
def _build_measure(name: str) -> Column:
    return MEASURES[name]().alias(name)


def aggregate_measures(
    silver: DataFrame, columns: Sequence[str], single_pass: bool = False
) -> DataFrame:
    """Aggregate the measures in `columns`, grouping by the remaining columns.

    Each distinct count is aggregated separately. In a combined aggregation, Spark would expand every claim once per
    count and keep aggregation buffers for all sums per id, in memory and in the shuffle. For small inputs,
    `single_pass` accepts that overhead to scan the rows only once.
    """
    group_cols = [name for name in columns if name not in MEASURES]
    measures = [name for name in columns if name in MEASURES]
    separate_measures = [
        [name] for name in measures if name in _DISTINCT_COUNTS and not single_pass
    ]
    combined_measures = [name for name in measures if [name] not in separate_measures]
    aggregates = [
        silver.groupBy(*group_cols).agg(*map(_build_measure, names))
        for names in (combined_measures, *separate_measures)
        if names
    ]
    if len(aggregates) == 1:
        return aggregates[0]
    return (
        union_by_name(aggregates)
        .groupBy(*group_cols)
        .agg(*[F.max(name).alias(name) for name in measures])
    )


def summarize(silver: DataFrame, table: str, single_pass: bool = False) -> DataFrame:
    """Aggregate silver rows into the given summary table. Nulls form groups like any other value."""
    return aggregate_measures(silver, TABLE_COLUMNS[table], single_pass)
