"""Run one job from the command line.

    python -m canopy node_inclusive_totals /data/controlling --out /data/out/node_totals
    python -m canopy --list

The job runs in the current Spark configuration (``spark-submit`` or
``pyspark`` defaults); ``spark.checkpoint.dir`` must name a shared folder.
Without ``--out`` the first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from canopy.plans import controlling, feed_jobs, history, org_chart, parts, setup_jobs, streaming_jobs, tree_reports

JOB_MODULES = (controlling, history, org_chart, parts, setup_jobs, feed_jobs, streaming_jobs, tree_reports)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Public functions of the job modules that take ``(spark, folder, ...)``."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run the job and print or store its result."""
    parser = argparse.ArgumentParser(prog="python -m canopy", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("folder", nargs="?", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--out", help="write the result as Parquet to this path")
    parser.add_argument("--list", action="store_true", help="list the job names")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; see --list")
    spark = SparkSession.builder.appName(f"canopy {args.job}").getOrCreate()
    result = available[args.job](spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
