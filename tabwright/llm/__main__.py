"""Run one corpus job: ``python -m tabwright.llm JOB SOURCE [--output FOLDER] [--set NAME=JSON ...]``."""

from tabwright.__main__ import main
from tabwright.catalog import discover_jobs
from tabwright.llm import queries

if __name__ == "__main__":
    main(known=discover_jobs(queries))
