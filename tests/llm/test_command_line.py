"""Tests for running the corpus jobs from the command line."""

from homeledger.cli import main
from homeledger.llm.__main__ import build_parser


def test_job_writes_to_output_and_result_dirs(spark, table, tmp_path):
    table("pages", [(1, "http://made-up.example/", "<p>made up</p>")], tmp_path)
    dir_args = [
        "--output-dir",
        str(tmp_path / "archives"),
        "--result-dir",
        str(tmp_path / "result"),
    ]
    main(["archive_pages", str(tmp_path), *dir_args], build_parser())
    assert spark.read.parquet(str(tmp_path / "result")).first().payload_bytes == 14
    assert len(list(tmp_path.glob("archives/indexed/*.warc.gz"))) == 1


def test_job_without_result_dir_prints_rows(table, tmp_path, capsys):
    # The URLs and chat turn are synthetic.
    table("pages", [(1, "http://bad.example/", "")], tmp_path)
    table("blocked_urls", [("https://www.bad.example",)], tmp_path)
    table("conversations", [(1, 0, "user", "hi")], tmp_path)
    for job, expected_output in (
        ("judge_pages", "block"),
        ("training_windows", "<turn user>hi"),
    ):
        main([job, str(tmp_path)], build_parser())
        assert expected_output in capsys.readouterr().out
