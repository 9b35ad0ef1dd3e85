"""Provider analytics: peer benchmarks, segmentation and member transfer networks."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    isnotnull,
    lit,
    log,
    log1p,
    stddev_pop,
    struct,
    unix_date,
    year,
)

from claimstrata.functions.money import exact_sum, to_money
from claimstrata.operators.communities import find_communities
from claimstrata.operators.frames import union_by_name
from claimstrata.operators.graphs import Graph
from claimstrata.operators.joins import lookup_join
from claimstrata.operators.ordered import with_previous
from claimstrata.operators.pagerank import pagerank
from claimstrata.plans.cleaning import (
    clean_claims,
    get_dated_claims,
    is_decided,
    is_denied,
    is_high_cost,
)
from claimstrata.sources.scratch import ScratchDir

TRANSFER_WITHIN_DAYS = 30


def peer_benchmark(claims: DataFrame) -> DataFrame:
    """Compare each provider's payments and denials with the all-provider average for the same procedure mix."""
    adjudicated = clean_claims(claims).filter(
        is_decided() & isnotnull("procedure_code")
    )
    procedure_mix = ScratchDir(claims.sparkSession).keep(
        adjudicated.groupBy("provider_id", "procedure_code").agg(
            count("*").alias("claims"),
            count_if(is_denied()).alias("denied"),
            exact_sum("paid_amount").alias("paid"),
        )
    )
    baselines = procedure_mix.groupBy("procedure_code").agg(
        (F.sum("paid").cast("double") / F.sum("claims")).alias("usual_paid"),
        (F.sum("denied") / F.sum("claims")).alias("usual_denied"),
    )
    member_counts = adjudicated.groupBy("provider_id").agg(
        count_distinct("member_id").alias("members")
    )
    return (
        union_by_name(
            [
                lookup_join(procedure_mix, baselines, "procedure_code", "inner"),
                member_counts,
            ]
        )
        .groupBy("provider_id")
        .agg(
            F.sum("claims").alias("decided_claims"),
            F.sum("denied").alias("denied_claims"),
            F.sum("members").alias("distinct_members"),
            to_money(F.sum("paid")).alias("total_paid_amount"),
            expr("sum(claims * usual_paid) AS expected_paid_amount"),
            expr("sum(claims * usual_denied) AS expected_denials"),
        )
        .selectExpr(
            "*",
            "try_divide(total_paid_amount, expected_paid_amount) AS cost_index",
            "try_divide(denied_claims, expected_denials) AS denial_index",
        )
    )


def panel_cost(claims: DataFrame) -> DataFrame:
    """Attribute members to the provider with the most visit days each year, and return panel size and total cost.

    Ties are broken by latest visit, then by smallest provider id. Every step is an aggregation, so skewed member or
    provider keys are partially aggregated before each shuffle.
    """
    attribution_order = struct(
        -col("days"), -unix_date("last_day"), "provider_id", "paid"
    )
    return (
        get_dated_claims(claims)
        .groupBy("member_id", year("service_date").alias("service_year"), "provider_id")
        .agg(
            count_distinct("service_date").alias("days"),
            F.max("service_date").alias("last_day"),
            count("*").alias("claims"),
            exact_sum("paid_amount").alias("paid"),
        )
        .groupBy("member_id", "service_year")
        .agg(
            F.min(attribution_order).alias("main"),
            F.sum("claims").alias("claims"),
            F.sum("paid").alias("paid"),
        )
        .groupBy("main.provider_id", "service_year")
        .agg(
            count("*").alias("panel_members"),
            F.sum("claims").alias("claim_count"),
            to_money(F.sum("paid")).alias("total_paid_amount"),
            to_money(F.sum("paid") - F.sum("main.paid")).alias("outside_paid_amount"),
        )
        .withColumn("paid_per_member", col("total_paid_amount") / col("panel_members"))
    )


def practice_segments(
    claims: DataFrame, num_segments: int = 5, min_claims: int = 20, seed: int = 1
) -> DataFrame:
    """Cluster providers with k-means on standardized volume, mean payment, denial rate and high-cost share."""
    claim_count = count("*")
    profiles = (
        clean_claims(claims)
        .groupBy("provider_id")
        .agg(
            claim_count.alias("claim_count"),
            (exact_sum("paid_amount").cast("double") / claim_count).alias(
                "mean_paid_amount"
            ),
            (count_if(is_denied()) / claim_count).alias("denied_share"),
            (count_if(is_high_cost()) / claim_count).alias("high_cost_share"),
        )
    )
    profiles = ScratchDir(claims.sparkSession).keep(
        profiles.filter(col("claim_count") >= min_claims)
    )
    features = [
        log("claim_count"),
        log1p("mean_paid_amount"),
        col("denied_share"),
        col("high_cost_share"),
    ]
    feature_stats = profiles.select(
        *[struct(avg(feature), stddev_pop(feature)) for feature in features]
    ).first()
    scaled_features = [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(features, feature_stats, strict=True)
        if stddev
    ]
    if not scaled_features:
        return profiles.withColumn("segment", lit(0))
    vectorized = profiles.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    model = KMeans(
        k=num_segments,
        seed=seed,
        maxIter=50,
        tol=0.01,
        solver="row",
        predictionCol="segment",
    ).fit(vectorized)
    return model.transform(vectorized).drop("features")


def transfers(claims: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Build provider transfer edges: `weight` counts consecutive visits to `source` then `target` within 30 days."""
    within_transfer_period = (
        datediff("service_date", "previous.service_date") <= TRANSFER_WITHIN_DAYS
    )
    return scratch.keep(
        with_previous(
            get_dated_claims(claims),
            "member_id",
            ["service_date", "provider_id"],
            scratch,
        )
        .filter(
            within_transfer_period & (col("provider_id") != col("previous.provider_id"))
        )
        .groupBy(
            col("previous.provider_id").alias("source"),
            col("provider_id").alias("target"),
        )
        .agg(count("*").alias("weight"))
    )


def referral_rank(claims: DataFrame) -> DataFrame:
    """Return each provider's transfer counts and its PageRank (`influence`) in the transfer graph."""
    scratch = ScratchDir(claims.sparkSession)
    edges = transfers(claims, scratch)
    transfer_counts = (
        edges.selectExpr(
            "stack(2, target, weight, 0L, source, 0L, weight) AS (provider_id, received, sent)"
        )
        .groupBy("provider_id")
        .agg(
            F.sum("received").alias("transfers_in"),
            F.sum("sent").alias("transfers_out"),
        )
    )
    return transfer_counts.join(
        pagerank(Graph.of(edges, scratch), scratch).toDF("provider_id", "influence"),
        "provider_id",
    )


def care_networks(claims: DataFrame) -> DataFrame:
    """Detect communities of providers that transfer members mostly among themselves.

    Returns one row per provider with a transfer. `community_id` is the smallest provider id in its community, and
    `internal_share` is the fraction of its inbound and outbound transfers that stay within the community.
    """
    scratch = ScratchDir(claims.sparkSession)
    edges = transfers(claims, scratch)
    membership = find_communities(Graph.of(edges, scratch), scratch).toDF(
        "provider_id", "community"
    )
    symmetric_edges = edges.selectExpr(
        "stack(2, source, target, target, source) AS (provider_id, partner)", "weight"
    )
    partner_membership = membership.toDF("partner", "partner_community")
    labeled_edges = lookup_join(symmetric_edges, membership, "provider_id", "inner")
    transfer_counts = (
        lookup_join(
            labeled_edges,
            partner_membership,
            "partner",
            "inner",
            keys_from=symmetric_edges,
        )
        .groupBy("provider_id", "community")
        .agg(
            F.sum("weight").alias("transfers"),
            expr(
                "sum(IF(community = partner_community, weight, 0)) AS internal_transfers"
            ),
        )
    )
    communities = membership.groupBy("community").agg(
        F.min("provider_id").alias("community_id"), count("*").alias("community_size")
    )
    return lookup_join(
        transfer_counts, communities, "community", "inner", keys_from=membership
    ).selectExpr(
        *(
            "provider_id",
            "community_id",
            "community_size",
            "transfers",
            "internal_transfers",
        ),
        "internal_transfers / transfers AS internal_share",
    )
