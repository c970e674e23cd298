"""Check that the README lists every corpus job and that its corpus examples run."""

import re

from quayside.llm import jobs
from quayside.registry import discover_jobs
from tests.test_readme import README


def test_every_job_is_listed():
    assert [name for name in discover_jobs([jobs]) if f"`{name}`" not in README] == []


def test_examples_run(spark, small_dir, tmp_path):
    crawl_df = jobs.load(spark, small_dir, "pages").toDF("id", "address", "body")
    namespace = {
        "spark": spark,
        "data_dir": small_dir,
        "output_dir": f"{tmp_path}/out",
        "crawl": crawl_df,
    }
    for example in re.findall(r"```py\n(.*?)```", README, re.DOTALL):
        exec(example, namespace)
    assert len(spark.read.parquet(namespace["output_dir"]).first().input_ids) == 2048
    assert 0 < namespace["unique"].count() <= crawl_df.count()
