"""Command line: run one job over a data folder.

    python -m platterstat --list
    python -m platterstat vault_daily_failures /data/fleet
    python -m platterstat top_vaults_with_models /data/fleet --out /data/reports/top_vaults
    python -m platterstat top_failing_models /data/fleet --k 20
    python -m platterstat vault_daily_failures /data/fleet --counts 3 4 5

Without ``--out`` the result is shown (``--rows`` lines); with it the result is
written as Parquet to a new folder.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from platterstat.plans import building_blocks, fleet, incremental, ingest, nightly, publishing, reports
from platterstat.session import build_session
from platterstat.streaming import jobs as streaming_jobs

JOB_MODULES = (reports, fleet, ingest, publishing, incremental, nightly, building_blocks, streaming_jobs)


def available_jobs() -> dict[str, Callable]:
    """Every public function of the job modules taking (spark, data_dir)."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="platterstat", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding the Parquet tables")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--rows", type=int, default=50, help="rows to show without --out")
    parser.add_argument("--k", type=int, help="length of the rankings")
    parser.add_argument("--counts", type=int, nargs="+", help="failures per vault-day to report")
    parser.add_argument("--master", default=None, help="Spark master, such as local[8]")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list:
        for name, fn in jobs.items():
            summary = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name:35s} {summary}")
        return 0
    if not args.job or not args.data_dir or args.job not in jobs:
        parser.error("give a job name from --list and a data folder")
    options = {name: value for name, value in (("k", args.k), ("counts", args.counts)) if value is not None}
    unknown = options.keys() - inspect.signature(jobs[args.job]).parameters.keys()
    if unknown:
        parser.error(f"{args.job} doesn't take --{', --'.join(sorted(unknown))}")
    spark = build_session(args.master, app_name=f"platterstat-{args.job}")
    result = jobs[args.job](spark, args.data_dir, **options)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
