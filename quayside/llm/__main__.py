"""Run a corpus job from the command line."""

from quayside.cli import main
from quayside.llm import jobs
from quayside.registry import discover_jobs

main(jobs=discover_jobs([jobs]))
