"""Silver job: keep the denormalized claims table and its monthly metrics in sync with bronze.

The high-water mark and the affected months are checkpointed before the table is modified. After an interruption, the
next run therefore reprocesses the same claims and still refreshes any month that a claim has moved out of.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from claimstrata.functions.dates import high_water_mark
from claimstrata.jobs.bronze import Progress, changed_keys, settled
from claimstrata.jobs.lake import Lake
from claimstrata.jobs.publish import publish_summary
from claimstrata.operators.partitions import (
    Partition,
    normalize_partitions,
    in_partitions,
    collect_partitions,
)
from claimstrata.operators.staging import stage_rows
from claimstrata.plans.cleaning import clean_claims, with_claim_month
from claimstrata.plans.impact import (
    get_claims_to_rebuild,
    find_impacted_by_keys,
    find_impacted_since,
)
from claimstrata.plans.member_claims import (
    BronzeTables,
    member_claims,
    build_silver_rows,
)
from claimstrata.plans.summaries import METRICS
from claimstrata.schemas import FEEDS
from claimstrata.session import run_concurrently
from claimstrata.sources.scratch import ScratchDir

CLAIMS_STEP = "silver.member_claims"


def run(lake: Lake) -> dict[str, DataFrame]:
    """Update both silver tables from bronze and return them in full for the quality gate."""
    sync_claims(lake)
    lake.finished(CLAIMS_STEP)
    refresh_metrics(lake)
    lake.finished(f"silver.{METRICS}")
    return {
        "member_claims": lake.member_claims.read(),
        METRICS: lake.summary(METRICS).read(),
    }


def sync_claims(lake: Lake) -> None:
    """Update the claims table using the cheapest safe strategy. No data is read if bronze is unchanged.

    The high-water mark cannot detect late-arriving files or withdrawn deliveries. The bronze change log is used in
    those cases, and whenever `exact_silver` is enabled.
    """
    states = _bronze_states(lake)
    checkpoint = lake.progress(CLAIMS_STEP).read()
    metadata = _build_metadata(lake, states)
    synced_versions = checkpoint.get("bronze_versions", {})
    feed_progress = [
        (state, synced_versions.get(feed, 0)) for feed, state in states.items()
    ]
    has_late_data = any(
        state.changed_by(checkpoint.get("merged_through", ""), version)
        for state, version in feed_progress
    )
    delete_invalid = lake.settings.exact_silver or any(
        state.withdrawn_version > version for state, version in feed_progress
    )
    if (
        not _can_merge(lake)
        or checkpoint.get("rules", metadata["rules"]) != metadata["rules"]
    ):
        rebuild_claims(lake, lake.read_bronze())
    elif synced_versions == metadata["bronze_versions"] and "mark" not in checkpoint:
        return
    elif not (has_late_data or delete_invalid):
        merge_since_high_water_mark(lake, lake.read_bronze())
    else:
        changes = [
            changed_keys(lake, feed, synced_versions.get(feed, -1)) for feed in FEEDS
        ]
        if any(keys_df is None for keys_df in changes):
            rebuild_claims(lake, lake.read_bronze())
        else:
            merge_changed_keys(
                lake, lake.read_bronze(), BronzeTables(*changes), delete_invalid
            )
    lake.progress(CLAIMS_STEP).write(metadata)


def mark_up_to_date(lake: Lake) -> None:
    """Record that the claims table was built from the current bronze versions."""
    lake.progress(CLAIMS_STEP).write(_build_metadata(lake, _bronze_states(lake)))


def rebuild_claims(lake: Lake, bronze: BronzeTables) -> None:
    """Rebuild the entire claims table and mark all of its old and new months for refresh."""
    settings = lake.settings
    progress = lake.progress(CLAIMS_STEP)
    mode = "overwrite" if settings.incremental else settings.write_mode
    if not lake.member_claims.accepts(mode):
        return
    progress.write({"building": True})
    _mark_months_for_refresh(lake, _stored_months(lake))
    if settings.incremental:
        # Bucketing only benefits merges, and it costs an extra shuffle of the output rows.
        lake.member_claims.size_for(bronze.claims)
    table = lake.claims_joined_with(bronze.members, bronze.providers)
    table.write(member_claims(bronze, settings.high_cost_threshold), mode)
    _mark_months_for_refresh(lake, _stored_months(lake))
    progress.write({})


def merge_since_high_water_mark(lake: Lake, bronze: BronzeTables) -> list[Partition]:
    """Rebuild the claims changed since the table's high-water mark and return their old and new months.

    Rows are upserted and nothing is deleted, so a claim that has become invalid keeps its existing rows.
    Falls back to a full rebuild if the table is missing or incremental mode is disabled.
    """
    if not _can_merge(lake):
        rebuild_claims(lake, bronze)
        return _stored_months(lake)
    months = _merge(
        lake,
        bronze,
        find_impacted_since(bronze, _pin_high_water_mark(lake)),
        delete_invalid=False,
    )
    lake.progress(CLAIMS_STEP).forget("mark")
    return months


def merge_changed_keys(
    lake: Lake, bronze: BronzeTables, changes: BronzeTables, delete_invalid: bool = True
) -> list[Partition]:
    """Rebuild the claims affected by the changed keys. By default, delete those removed from bronze or now invalid."""
    return _merge(
        lake, bronze, find_impacted_by_keys(bronze.claims, changes), delete_invalid
    )


def backfill(lake: Lake, bronze: BronzeTables, months: Iterable[object]) -> None:
    """Rebuild and overwrite the given months of the claims table, leaving all other months unchanged."""
    months = normalize_partitions(months)
    claims_df = with_claim_month(clean_claims(bronze.claims)).filter(
        in_partitions("claim_month", months)
    )
    rebuilt_df = build_silver_rows(
        claims_df, bronze.members, bronze.providers, lake.settings.high_cost_threshold
    )
    _pin_high_water_mark(lake)
    _mark_months_for_refresh(lake, months)
    lake.claims_joined_with(bronze.members, bronze.providers).replace_partitions(
        rebuilt_df, months
    )


def refresh_metrics(lake: Lake) -> list[Partition]:
    """Recompute metrics for the changed months (all months if the table is missing) and return those months."""
    pending_months = lake.metrics_manifest.read()
    full_refresh = not (lake.settings.incremental and lake.summary(METRICS).exists())
    months = publish_summary(
        lake,
        METRICS,
        lake.member_claims.read(),
        None if full_refresh else pending_months,
    )
    lake.metrics_manifest.clear(pending_months)
    return months


def _bronze_states(lake: Lake) -> dict[str, Progress]:
    return {feed: settled(lake, feed) for feed in FEEDS}


def _build_metadata(lake: Lake, states: dict[str, Progress]) -> dict[str, object]:
    """Build the checkpoint metadata for an up-to-date claims table: its bronze inputs and transformation rules."""
    return {
        "bronze_versions": {feed: state.version for feed, state in states.items()},
        "merged_through": max(state.merged_through or "" for state in states.values()),
        "rules": {
            "high_cost_threshold": lake.settings.high_cost_threshold,
            "exact": lake.settings.exact_silver,
        },
    }


def _stored_months(lake: Lake) -> list[Partition]:
    table = lake.member_claims
    if table.partition_by == ["claim_month"] or not table.exists():
        return table.partitions()
    return collect_partitions(table.read())


def _can_merge(lake: Lake) -> bool:
    settings = lake.settings
    is_complete = lake.member_claims.exists() and not lake.progress(
        CLAIMS_STEP
    ).read().get("building")
    return settings.incremental and bool(settings.silver_keys) and is_complete


def _pin_high_water_mark(lake: Lake) -> str | None:
    """Return the high-water mark, pinned until a merge completes so new rows can't move it past unprocessed changes."""
    progress = lake.progress(CLAIMS_STEP)
    if "mark" not in progress.read():
        progress.update(
            mark=high_water_mark(lake.member_claims.read(), "last_touched_at")
        )
    return progress.read()["mark"]


def _mark_months_for_refresh(lake: Lake, months: Sequence[Partition]) -> None:
    lake.metrics_manifest.add(months)
    lake.manifest.add(months)


def _merge(
    lake: Lake, bronze: BronzeTables, impacted_df: DataFrame, delete_invalid: bool
) -> list[Partition]:
    table = lake.claims_joined_with(bronze.members, bronze.providers)
    settings = lake.settings
    with ScratchDir(lake.spark) as scratch:
        claim_ids = stage_rows(
            scratch, impacted_df.select("claim_id"), ["claim_id"]
        ).keys
        if claim_ids.is_empty():
            return []
        staged, old_partitions = run_concurrently(
            lake.spark,
            lambda: stage_rows(
                scratch,
                get_claims_to_rebuild(bronze.claims, claim_ids),
                settings.silver_keys,
                table.folder(),
            ),
            lambda: table.folders_holding(claim_ids),
        )
        months = table.partitions(old_partitions + staged.partitions)
        _mark_months_for_refresh(lake, months)
        rebuilt_df = build_silver_rows(
            staged.rows, bronze.members, bronze.providers, settings.high_cost_threshold
        )
        table.merge(
            rebuilt_df,
            claim_ids if delete_invalid else staged.keys,
            old_partitions,
            staged.partitions,
        )
    return months
