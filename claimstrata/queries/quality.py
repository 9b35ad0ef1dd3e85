"""Data quality queries: quality gates, user-defined rules and raw data profiling."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode

from claimstrata.operators.frames import union_by_name
from claimstrata.operators.joins import fits_broadcast
from claimstrata.plans import profiles
from claimstrata.plans.cleaning import get_rejected_claims
from claimstrata.plans.landing import ingest_month, with_record_hash
from claimstrata.plans.summaries import GOLD_INPUTS, GOLD_TABLES, METRICS, summarize
from claimstrata.quality.gate import read_reports, run_gate, validate
from claimstrata.quality.rules import failures_by, frequent_violations, rules_by_dataset
from claimstrata.quality.suites import suite
from claimstrata.queries.book import InputDataset
from claimstrata.schemas import FEEDS
from claimstrata.session import map_concurrently
from claimstrata.settings import Gates

_RESULT_COLUMNS = ("element_count", "unexpected_count", "success")


def _run_quality_gate(
    dataset: InputDataset, layer: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    settings = dataset.new_lake().settings
    run_gate(dataset.spark, settings, layer, tables)
    results_df = read_reports(dataset.spark, settings.folder("quality"))
    return results_df.select(
        "layer", "dataset", "rule_type", "column_name", *_RESULT_COLUMNS
    )


def _materialize_if_shuffled(dataset: InputDataset, silver_df: DataFrame) -> DataFrame:
    """Materialize silver if its joins shuffle the claims. Broadcast joins are cheaper to recompute than to store."""
    return (
        silver_df
        if all(map(fits_broadcast, dataset.landed[1:]))
        else dataset.scratch.keep(silver_df)
    )


def quality_gate_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the three bronze tables against their suites and return the saved results, one row per rule."""
    dataset = InputDataset(spark, data_dir)
    return _run_quality_gate(
        dataset,
        "bronze",
        {feed: with_record_hash(dataset.table(feed), feed) for feed in FEEDS},
    )


def quality_gate_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate both silver tables, including orphan claim and overpayment checks, and return the saved results."""
    dataset = InputDataset(spark, data_dir)
    silver_df = _materialize_if_shuffled(dataset, dataset.silver)
    return _run_quality_gate(
        dataset,
        "silver",
        {"member_claims": silver_df, METRICS: summarize(silver_df, METRICS)},
    )


def quality_gate_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate both gold reports against their suites and return the saved results, one row per rule."""
    dataset = InputDataset(spark, data_dir)
    silver_df = _materialize_if_shuffled(dataset, dataset.silver.select(*GOLD_INPUTS))
    return _run_quality_gate(
        dataset, "gold", {name: summarize(silver_df, name) for name in GOLD_TABLES}
    )


def quality_gate_offending_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every layer's gate and return each failed rule's most frequent invalid values from the saved results."""
    dataset = InputDataset(spark, data_dir)
    settings = dataset.new_lake(Gates(fail_on_error=False)).settings
    silver_df = dataset.scratch.keep(dataset.silver)
    summary_dfs = map_concurrently(
        spark,
        lambda name: dataset.scratch.keep(summarize(silver_df, name)),
        (METRICS, *GOLD_TABLES),
    )
    tables_by_layer = {
        "bronze": {feed: with_record_hash(dataset.table(feed), feed) for feed in FEEDS},
        "silver": {"member_claims": silver_df, METRICS: summary_dfs[0]},
        "gold": dict(zip(GOLD_TABLES, summary_dfs[1:], strict=True)),
    }
    map_concurrently(
        spark,
        lambda layer: run_gate(spark, settings, layer, tables_by_layer[layer]),
        tables_by_layer,
    )
    return (
        read_reports(spark, settings.folder("quality"))
        .select("*", posexplode("offending_values").alias("place", "value"))
        .withColumn("value_rank", col("place") + 1)
        .select(
            "layer",
            "dataset",
            "rule_type",
            "column_name",
            "value_rank",
            "value.*",
            "unexpected_count",
        )
    )


def quality_failures_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bronze rule failures by source file so that a failed gate can be traced to its upstream sources."""
    dataset = InputDataset(spark, data_dir)
    failures_by_feed = {
        feed: failures_by(dataset.table(feed), suite("bronze", feed), "source_file")
        for feed in FEEDS
    }
    return union_by_name(
        df.select(lit(feed).alias("dataset"), "*")
        for feed, df in failures_by_feed.items()
    )


def quality_rules_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the landed tables against the rules in the `quality_rules` table and return the saved results."""
    dataset = InputDataset(spark, data_dir)
    validate(
        spark,
        dataset.scratch.path,
        "landed",
        dataset.landed._asdict(),
        rules_by_dataset(dataset.table("quality_rules")),
    )
    return read_reports(spark, dataset.scratch.path).select(
        "rule_id", "dataset", "column_name", "rule_type", *_RESULT_COLUMNS
    )


def quality_violation_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent invalid values for each rule in the `quality_rules` table."""
    dataset = InputDataset(spark, data_dir)
    return frequent_violations(
        spark,
        dataset.landed._asdict(),
        rules_by_dataset(dataset.table("quality_rules")),
    )


def claims_raw_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile landed claims for missing IDs and negative payments, grouped by raw status."""
    return profiles.claims_profile(InputDataset(spark, data_dir).table("claims"))


def members_raw_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile landed members for missing IDs, names, birth dates and states, grouped by plan."""
    return profiles.members_profile(InputDataset(spark, data_dir).table("members"))


def providers_raw_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile landed providers for missing IDs, names, NPIs and states, grouped by raw specialty."""
    return profiles.providers_profile(InputDataset(spark, data_dir).table("providers"))


def rejected_claims_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine claims dropped during cleaning, with all rejection reasons, so they can be corrected upstream."""
    dataset = InputDataset(spark, data_dir)
    table = dataset.new_lake().table(
        "silver", "rejected_claims", partition_by="ingest_month", derive=ingest_month
    )
    table.overwrite(get_rejected_claims(dataset.table("claims")))
    return table.read()


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each raw file for header drift and malformed lines."""
    return profiles.audit_raw_files(InputDataset(spark, data_dir).table("feed_lines"))


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphan member and provider keys on valid claims, the amounts affected and when the missing records arrive."""
    dataset = InputDataset(spark, data_dir)
    return profiles.find_orphan_keys(
        dataset.landed, dataset.deliveries("members"), dataset.deliveries("providers")
    )


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate business keys, which cause claim rows to fan out in joins."""
    return profiles.find_duplicate_keys(InputDataset(spark, data_dir).landed)
