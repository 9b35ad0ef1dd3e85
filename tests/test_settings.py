"""Tests for settings validation, YAML config loading and the CLI."""

from __future__ import annotations

from pathlib import Path

import pytest

from claimstrata import Feed, Gates, Settings, Storage, load_settings
from claimstrata.__main__ import EXIT_QUALITY_GATE_FAILED, main

EXAMPLE_CONFIG_PATH = Path(__file__).resolve().parents[1] / "examples" / "lake.yml"


def test_example_config_loads_with_paths_relative_to_config_file():
    settings = load_settings(EXAMPLE_CONFIG_PATH)
    assert settings.folder("silver") == str(
        EXAMPLE_CONFIG_PATH.parent / "lake" / "silver"
    )
    assert [feed.merge_keys for feed in settings.feeds] == [
        ["claim_id"],
        ["member_id"],
        ["provider_id"],
    ]
    assert settings.incremental and settings.gates == Gates(
        enabled=True, fail_on_error=True
    )


def test_paths_with_uri_scheme_are_unchanged(tmp_path):
    (tmp_path / "lake.yml").write_text("root: hdfs:///lake\npaths: {quality: reports}")
    settings = load_settings(tmp_path / "lake.yml")
    assert (settings.folder("gold"), settings.folder("quality")) == (
        "hdfs:///lake/gold",
        str(tmp_path / "reports"),
    )


@pytest.mark.parametrize(
    "options",
    [
        {"write_mode": "merge"},
        {"formats": {"gold": "xlsx"}},
        {"paths": {"tin": "x"}},
        {"silver_keys": ["member_id"]},
        {"tables": {"claims": Storage(partition_by=[])}},
    ],
)
def test_invalid_settings_are_rejected_on_init(options):
    with pytest.raises(ValueError):
        Settings("lake", **options)


@pytest.mark.parametrize(
    ("options", "message"),
    [({"schema": "drugs"}, "Unknown schema"), ({"keys": ["x"]}, "merge")],
)
def test_feed_rejects_unknown_schema_or_merge_keys(options, message):
    with pytest.raises(ValueError, match=message):
        Feed("claims", "claims.csv", **options)


@pytest.mark.parametrize(
    ("npi", "status"), [("9000000001", 0), ("unknown", EXIT_QUALITY_GATE_FAILED)]
)
def test_exit_status_reflects_quality_gate_result(spark, tmp_path, npi, status):
    # The provider record is synthetic test data.
    (tmp_path / "providers.csv").write_text(f"X;Elm Clinic;eye care;{npi};port elm;QN")
    feed_config = "{path: providers.csv, options: {header: false, sep: ';'}}"
    (tmp_path / "lake.yml").write_text(
        f"root: lake\nfeeds:\n  providers: {feed_config}"
    )
    assert main(["--config", str(tmp_path / "lake.yml"), "--layer", "bronze"]) == status
    report = (tmp_path / "lake" / "quality" / "bronze" / "providers.json").read_text()
    assert (f'"text_value": "{npi}"' in report) == (status == EXIT_QUALITY_GATE_FAILED)
