"""Tests for the command-line interface."""

import json
import shutil
from datetime import date

from homeledger.cli import build_parser, find_jobs, main
from homeledger.sources.warehouse import Warehouse


def test_discovers_jobs_and_parses_their_options():
    jobs = find_jobs()
    assert {
        "full_run",
        "market_summary",
        "stream_url_status",
        "asking_price_model",
    } < set(jobs)
    args = build_parser().parse_args(
        ["run", "asking_price_model", "folder", "--value-from", "2026-01-31"]
    )
    assert (args.job, args.value_from) == (
        jobs["asking_price_model"],
        date(2026, 1, 31),
    )


def test_refresh_can_ignore_fetch_errors_and_report_reads_its_output(
    spark, awkward_dir, tmp_path, capsys
):
    def get_status(dir_name):
        capsys.readouterr()
        main(["status", str(tmp_path / dir_name)])
        return json.loads(capsys.readouterr().out)

    main(
        ["run", "refresh_prices", awkward_dir, "--output-dir", str(tmp_path / "strict")]
    )
    main(
        [
            "run",
            "refresh_prices",
            awkward_dir,
            "--output-dir",
            str(tmp_path / "lenient"),
            "--ignore-errors",
        ]
    )
    assert (
        get_status("lenient")["counts"]["refresh"]["deactivated"]
        < get_status("strict")["counts"]["refresh"]["deactivated"]
    )

    main(["compact", str(tmp_path / "strict")])
    assert get_status("strict")["unused_folders"]
    main(
        [
            "run",
            "price_moves",
            str(tmp_path / "strict"),
            "--result-dir",
            str(tmp_path / "moves"),
        ]
    )
    assert (
        not spark.read.parquet(str(tmp_path / "moves"))
        .filter("changed_on >= '2025-07-01'")
        .isEmpty()
    )


def test_stream_processes_input_directory(spark, awkward_dir, tmp_path):
    (tmp_path / "inbox").mkdir()
    shutil.copy(f"{awkward_dir}/fetched_pages.parquet", tmp_path / "inbox")
    directories = [str(tmp_path / "inbox"), awkward_dir, str(tmp_path / "out")]
    main(["stream", "count-fetches", *directories, "--max-bytes", "9000"])
    assert (
        sum(
            row.fetches
            for row in Warehouse(spark, str(tmp_path / "out"))
            .read("fetch_health")
            .collect()
        )
        == 600
    )
