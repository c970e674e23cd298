"""Test that the README lists every job and that its Python examples run."""

import re
from pathlib import Path

from quayside import session
from quayside.registry import discover_jobs

README = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")


def test_every_job_is_listed():
    assert [name for name in discover_jobs() if f"`{name}`" not in README] == []


def test_examples_run(spark, small_dir, monkeypatch, capsys):
    monkeypatch.setattr(session, "build_session", lambda: spark)
    orders_df = spark.range(600).selectExpr(
        "id AS order_id",
        "id % 3 AS region",
        "nullif(id % 50, 0) AS price",
        "int(id % 50 > 30) AS returned",
    )
    for example in re.findall(r"```python\n(.*?)```", README, re.DOTALL):
        exec(example, {"data_dir": small_dir, "orders": orders_df})
    assert capsys.readouterr().out.count("naive_bayes") == 2
