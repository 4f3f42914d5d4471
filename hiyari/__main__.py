"""Run one job and write its result as Parquet.

    python -m hiyari JOB DATA_FOLDER OUTPUT [--cohort N] [--round N]

JOB is a function name of ``hiyari.jobs`` (e.g. ``risk_table_v2``,
``scene_agenda``, ``build_review_decks``); ``--list`` prints them.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from hiyari import jobs
from hiyari.session import configure


def job_names() -> list[str]:
    """Jobs that take (spark, data folder, ...)."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and params[:2] == ["spark", "root"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m hiyari", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_folder", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--cohort", type=int)
    parser.add_argument("--round", type=int, dest="round_no")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if not (args.job and args.data_folder and args.output) or args.job not in job_names():
        parser.error("give a job name (see --list), a data folder and an output folder")
    fn = getattr(jobs, args.job)
    params = inspect.signature(fn).parameters
    kwargs = {}
    if args.cohort is not None and "cohort_id" in params:
        kwargs["cohort_id"] = args.cohort
    if args.round_no is not None and "round_no" in params:
        kwargs["round_no"] = args.round_no
    from pyspark.sql import SparkSession

    spark = configure(SparkSession.builder.appName(f"hiyari-{args.job}").getOrCreate())
    fn(spark, args.data_folder, **kwargs).write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
