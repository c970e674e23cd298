import runpy
import sys

from quayside import cli


def test_cli_runs_corpus_job(spark, small_dir, tmp_path, monkeypatch):
    output_path = str(tmp_path / "result")
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    monkeypatch.setattr(
        sys, "argv", ["llm", "exact_duplicates", small_dir, "--save", output_path]
    )
    runpy.run_module("quayside.llm", run_name="__main__")
    assert "keep_id" in spark.read.parquet(output_path).columns
