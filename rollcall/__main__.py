"""Command line: run one job over a folder of source tables and write its result.

    spark-submit --py-files rollcall.zip rollcall/__main__.py JOB SOURCE_FOLDER OUTPUT_FOLDER
    python -m rollcall --list

JOB is the name of a function in ``rollcall.plans.jobs`` or ``rollcall.streaming.jobs``
(for example ``top_villains_per_publisher``). The result is written as Parquet to
OUTPUT_FOLDER, replacing what is there.
"""

from __future__ import annotations

import inspect
import sys

from rollcall.plans import jobs as batch_jobs
from rollcall.streaming import jobs as stream_jobs


def available() -> dict:
    found = {}
    for module in (batch_jobs, stream_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                found[name] = fn
    return found


def main(argv: list[str]) -> int:
    jobs = available()
    if argv == ["--list"]:
        print("\n".join(sorted(jobs)))
        return 0
    if len(argv) != 3 or argv[0] not in jobs:
        print(__doc__, file=sys.stderr)
        return 2
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"rollcall-{argv[0]}").getOrCreate()
    jobs[argv[0]](spark, argv[1]).write.mode("overwrite").parquet(argv[2])
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
