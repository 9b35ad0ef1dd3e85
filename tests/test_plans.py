"""Tests for physical plan properties that query results on small inputs cannot reveal."""

from __future__ import annotations

import re

import pytest

from claimstrata.plans.summaries import MONTHLY_COST, summarize
from claimstrata.queries import (
    bronze,
    finance,
    members,
    providers,
    quality,
    review,
    silver,
)
from claimstrata.queries.book import InputDataset
from claimstrata.sources import scratch
from tests.support import plan_of


def test_validity_filter_is_pushed_down(spark, small_book):
    (pushed_filters,) = re.findall(
        r"PushedFilters: .*", plan_of(silver.clean_claims(spark, small_book))
    )
    assert (
        "IsNotNull(claim_id)" in pushed_filters
        and "GreaterThanOrEqual(paid_amount,0.0)" in pushed_filters
    )


def test_report_prunes_unused_columns(spark, small_book):
    schemas = " ".join(
        re.findall(
            r"ReadSchema: .*",
            plan_of(summarize(InputDataset(spark, small_book).silver, MONTHLY_COST)),
        )
    )
    assert "plan_id" in schemas
    assert not any(
        name in schemas
        for name in ("diagnosis_code", "full_name", "specialty", "source_file")
    )


def test_small_dimensions_are_joined_without_shuffling_claims(spark, small_book):
    assert "hashpartitioning" not in plan_of(InputDataset(spark, small_book).silver)


def test_silver_filter_is_pushed_down_when_joins_are_unsalted(spark, small_book):
    plan = plan_of(
        InputDataset(spark, small_book).silver.filter("procedure_code = '001'")
    )
    assert "EqualTo(procedure_code,001)" in plan and "_origin" not in plan


def test_large_dimensions_are_never_broadcast(spark, nothing_fits, small_book):
    plan = plan_of(InputDataset(spark, small_book).silver)
    assert "Broadcast" not in plan and re.search(
        r"hashpartitioning\(provider_id#\d+, _salt", plan
    )


def test_salted_joins_preserve_column_pruning_and_predicate_pushdown(
    spark, nothing_fits, small_book
):
    plan = plan_of(summarize(InputDataset(spark, small_book).silver, MONTHLY_COST))
    assert "_salt" in plan and "GreaterThanOrEqual(paid_amount,0.0)" in plan
    assert "diagnosis_code" not in plan and "full_name" not in plan


@pytest.mark.parametrize(
    "query",
    [
        bronze.claim_change_log,
        bronze.claims_with_plan_at_arrival,
        bronze.merge_audit_counts,
        finance.cost_change_drivers,
        finance.cost_concentration,
        finance.cost_subtotals,
        finance.top_cost_members,
        members.care_episodes,
        providers.provider_panel_cost,
        quality.csv_file_audit,
        quality.duplicate_key_report,
        quality.orphan_references,
        quality.quality_violation_samples,
        review.claims_audit_sample,
        review.duplicate_billing_suspects,
    ],
)
def test_plans_avoid_cross_joins_single_partitions_and_python_udfs(
    spark, small_book, monkeypatch, query
):
    stored_dfs, original_store = [], scratch.store

    def spy_store(df, path, **metrics):
        stored_dfs.append(df)
        return original_store(df, path, **metrics)

    monkeypatch.setattr(scratch, "store", spy_store)
    plans = "".join(map(plan_of, [query(spark, small_book), *stored_dfs]))
    assert not re.findall(
        "CartesianProduct|NestedLoopJoin|SinglePartition|EvalPython", plans
    )


def test_report_computes_distinct_counts_without_expand(spark, small_book):
    assert "Expand" not in plan_of(
        summarize(InputDataset(spark, small_book).silver, MONTHLY_COST)
    )
