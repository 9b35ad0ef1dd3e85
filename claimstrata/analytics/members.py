"""Member analytics: utilization, episodes of care, model features, co-occurring diagnoses and identity resolution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    floor,
    get,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    lower,
    trim,
    when,
)

from claimstrata.functions.dates import month_number, parse_date
from claimstrata.functions.money import exact_sum, to_money, total
from claimstrata.functions.text import normalize_code
from claimstrata.operators.components import connected_components
from claimstrata.operators.frames import union_by_name
from claimstrata.operators.itemsets import find_frequent_itemsets
from claimstrata.operators.joins import lookup_join, apply_by_key_skew
from claimstrata.plans.cleaning import (
    clean_claims,
    clean_members,
    get_dated_claims,
    is_denied,
    is_high_cost,
)
from claimstrata.sources.scratch import ScratchDir

# A gap longer than this ends an episode. Two dates in the same calendar month are never further apart.
EPISODE_GAP_DAYS = 30
FEATURE_MONTHS = 12
OLDEST_AGE_BAND = 90


def utilization(claims: DataFrame, members: DataFrame, year: int) -> DataFrame:
    """Compute a year's claims and payments per enrolled member, by plan, gender and ten-year age band at year end."""
    age = year - F.year("date_of_birth")
    age_band = when(age >= 0, least(floor(age / 10) * 10, lit(OLDEST_AGE_BAND))).cast(
        "int"
    )
    enrolled = clean_members(members).filter(isnotnull("member_id"))
    enrolled = enrolled.select(
        "member_id", "plan_id", "gender", age_band.alias("age_band")
    ).distinct()
    member_totals = (
        clean_claims(claims)
        .filter(F.year("service_date") == year)
        .groupBy("member_id")
        .agg(count("*").alias("claims"), exact_sum("paid_amount").alias("paid"))
    )
    return (
        enrolled.join(member_totals, "member_id", "left")
        .groupBy("plan_id", "gender", "age_band")
        .agg(
            count("*").alias("member_count"),
            count("claims").alias("members_with_claims"),
            coalesce(F.sum("claims"), lit(0)).alias("claim_count"),
            coalesce(to_money(F.sum("paid")), lit(0.0)).alias("total_paid_amount"),
        )
        .selectExpr(
            "*",
            "1000 * claim_count / member_count AS claims_per_1000_members",
            "total_paid_amount / member_count AS paid_per_member",
        )
    )


def episodes(claims: DataFrame) -> DataFrame:
    """Sessionize each member's claims into episodes split by gaps of over 30 days, with date range and cost."""
    return apply_by_key_skew(
        get_dated_claims(claims),
        "member_id",
        _episodes_from_days,
        _episodes_from_months,
    )


def _episodes_from_days(rows: DataFrame) -> DataFrame:
    return _episode_totals(_with_episode_no(rows, "service_date", "service_date"))


def _episodes_from_months(rows: DataFrame) -> DataFrame:
    """Assign episodes using one row per member and month, since an episode-ending gap cannot fit within a month."""
    monthly = _with_episode_no(
        rows.groupBy("member_id", "claim_month").agg(*_date_range_aggs()),
        "start_date",
        "end_date",
    )
    episode_numbers = monthly.select("member_id", "claim_month", "episode_no")
    return _episode_totals(
        lookup_join(rows, episode_numbers, ["member_id", "claim_month"], "inner")
    )


def _with_episode_no(rows: DataFrame, start_col: str, end_col: str) -> DataFrame:
    member_window = Window.partitionBy("member_id").orderBy(start_col)
    is_same_episode = (
        datediff(start_col, lag(end_col).over(member_window)) <= EPISODE_GAP_DAYS
    )
    rows = rows.withColumn("starts", when(is_same_episode, 0).otherwise(1))
    return rows.withColumn(
        "episode_no", F.sum("starts").over(member_window).cast("int")
    )


def _date_range_aggs() -> list[Column]:
    return [
        F.min("service_date").alias("start_date"),
        F.max("service_date").alias("end_date"),
    ]


def _episode_totals(episode_claims: DataFrame) -> DataFrame:
    return episode_claims.groupBy("member_id", "episode_no").agg(
        *_date_range_aggs(),
        count("*").alias("claim_count"),
        count_distinct("provider_id").alias("distinct_providers"),
        total("paid_amount").alias("total_paid_amount"),
    )


def monthly_features(claims: DataFrame) -> DataFrame:
    """Build monthly and trailing 12-month utilization features per member and month with claims, without look-ahead."""
    rows = get_dated_claims(claims).withColumn("month", month_number("claim_month"))
    return apply_by_key_skew(
        rows,
        "member_id",
        lambda non_skewed: _features(non_skewed.repartition("member_id")),
        _features,
    )


def _features(rows: DataFrame) -> DataFrame:
    """Compute the features. Each window holds at most two rows per month, and every grouping includes `member_id`."""
    monthly = rows.groupBy("member_id", "month", "claim_month").agg(
        count("*").alias("claim_count"),
        exact_sum("paid_amount").alias("paid"),
        count_if(is_denied()).alias("denied"),
        count_if(is_high_cost()).alias("high_cost"),
    )
    cumulative_window = Window.partitionBy("member_id").orderBy("month")
    trailing_window = cumulative_window.rangeBetween(1 - FEATURE_MONTHS, 0)
    has_claims = isnotnull("claim_month")
    previous_claim_month = F.max(when(has_claims, col("month"))).over(
        cumulative_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    features = union_by_name([monthly, _distinct_count_deltas(rows)]).select(
        "member_id",
        "claim_month",
        "claim_count",
        to_money("paid").alias("paid_amount"),
        F.sum("claim_count").over(trailing_window).alias("claims_12m"),
        to_money(F.sum("paid").over(trailing_window)).alias("paid_12m"),
        F.sum("denied").over(trailing_window).alias("denied_12m"),
        F.sum("high_cost").over(trailing_window).alias("high_cost_12m"),
        F.sum("provider_step").over(cumulative_window).alias("providers_12m"),
        F.sum("diagnosis_step").over(cumulative_window).alias("diagnoses_12m"),
        (col("month") - previous_claim_month).alias("months_since_previous"),
    )
    return features.filter(has_claims)


def _distinct_count_deltas(rows: DataFrame) -> DataFrame:
    """Compute the monthly change in each member's trailing distinct provider and diagnosis counts.

    Each value emits +1 in the month it occurs and -1 when it recurs or leaves the window. The running sum of these
    deltas is the distinct count, which avoids exploding every claim into twelve rows.
    """
    unpivot_expr = (
        "stack(2, true, provider_id, false, diagnosis_code) AS (is_provider, value)"
    )
    next_occurrence = lead("seen").over(
        Window.partitionBy("member_id", "is_provider", "value").orderBy("seen")
    )
    intervals = (
        rows.selectExpr("member_id", "month AS seen", unpivot_expr)
        .filter(isnotnull("value"))
        .distinct()
        .withColumn("until", least(next_occurrence, col("seen") + FEATURE_MONTHS))
    )
    deltas = intervals.selectExpr(
        "member_id", "is_provider", "stack(2, seen, 1, until, -1) AS (month, step)"
    )
    return deltas.groupBy("member_id", "month").agg(
        expr("sum(IF(is_provider, step, 0)) AS provider_step"),
        expr("sum(IF(is_provider, 0, step)) AS diagnosis_step"),
    )


def diagnosis_sets(
    claims: DataFrame, min_percent: int = 2, min_members: int = 5
) -> DataFrame:
    """Find pairs and triples of diagnoses that frequently co-occur in members, with their support and lift."""
    diagnoses = clean_claims(claims).select(
        col("member_id").alias("basket"), normalize_code("diagnosis_code").alias("item")
    )
    itemsets = find_frequent_itemsets(
        diagnoses.filter("item != ''"),
        min_percent,
        min_members,
        ScratchDir(claims.sparkSession),
    )
    code_cols = [get("items", i).alias(f"code_{i + 1}") for i in range(3)]
    return itemsets.select(
        *code_cols, col("baskets").alias("member_count"), "support", "lift"
    )


def identity_clusters(member_rows: DataFrame) -> DataFrame:
    """Resolve each member id to a person id by transitively linking ids that share a name and date of birth.

    Matching ids are linked only to the smallest id in their group, which avoids generating all pairs.
    """
    scratch = ScratchDir(member_rows.sparkSession)
    name = lower(trim("full_name"))
    birth_date = parse_date("date_of_birth")
    match_key = when(name != "", concat(birth_date.cast("string"), lit(" "), name))
    identities = member_rows.filter(isnotnull("member_id")).select(
        "member_id", match_key.alias("identity")
    )
    identities = scratch.keep(identities.distinct())
    matchable = identities.filter(isnotnull("identity"))
    match_groups = matchable.groupBy("identity").agg(
        F.min("member_id").alias("anchor"), count("*").alias("ids")
    )
    edges = lookup_join(matchable, match_groups.filter("ids > 1"), "identity", "inner")
    components = connected_components(
        edges.select("member_id", "anchor"), scratch
    ).toDF("member_id", "person_id")
    cluster_sizes = components.groupBy("person_id").agg(
        (count("*") + 1).alias("id_count")
    )
    clustered = union_by_name(
        [
            lookup_join(components, cluster_sizes, "person_id", "inner"),
            cluster_sizes.withColumn("member_id", col("person_id")),
        ]
    )
    return (
        identities.select("member_id")
        .distinct()
        .join(clustered, "member_id", "left")
        .selectExpr(
            "member_id",
            "coalesce(person_id, member_id) AS person_id",
            "coalesce(id_count, 1) AS id_count",
        )
    )
