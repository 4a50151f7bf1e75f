"""Tests for running jobs from the command line."""

import pytest

from tests.support.tables import assert_same_rows, run_specification
from turnout import cli


def test_prints_job_result(spark, small_season, capsys):
    cli.main(["audit_transfers", small_season])
    assert "whole_ticket_transfers" in capsys.readouterr().out


def test_saves_result_and_writes_tables_to_output_dir(spark, small_season, tmp_path):
    result_path = str(tmp_path / "result")
    output_dir = tmp_path / "stored"
    cli.main(
        [
            "ingest_scan_webhooks",
            small_season,
            "--save",
            result_path,
            "--output",
            str(output_dir),
        ]
    )
    assert_same_rows(
        spark.read.parquet(result_path),
        run_specification(small_season, "ingest_scan_webhooks"),
    )
    assert list(output_dir.glob("*/quarantine.parquet"))


def test_rejects_unsupported_job_option(small_season):
    with pytest.raises(SystemExit):
        cli.main(["audit_transfers", small_season, "--seed", "3"])


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(cli.discover_jobs()) <= set(capsys.readouterr().out.split())
