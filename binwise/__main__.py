"""Command line: run one job over a table folder and write or show its result.

    python -m binwise refresh_summary /data/warehouse/2027-01-04 --run-ts "2027-01-04 18:00"
    python -m binwise scheduled_refresh /data/warehouse/live --store /data/state --checkpoint /data/ticks --cycles 0

On a cluster the executors need the package too:

    zip -r binwise.zip binwise
    spark-submit --py-files binwise.zip binwise/__main__.py bin_allocation /data/warehouse/2027-01-04 --output /data/out/alloc

Without ``--output`` the first rows are printed.  The master and other
settings come from spark-submit or the usual Spark configuration.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from binwise import jobs
from binwise.session import build_session
from binwise.streaming import jobs as stream_jobs


# Functions of the jobs module that are helpers, not jobs.
HELPERS = {"erp_tables", "open_store"}


def _job_table() -> dict:
    table = {name: fn for name, fn in vars(jobs).items()
             if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
             and name not in HELPERS
             and list(inspect.signature(fn).parameters)[:2] == ["spark", "base_dir"]}
    for name, fn in vars(stream_jobs).items():
        if inspect.isfunction(fn) and name.endswith("_job"):
            table[name[:-len("_job")]] = fn
    return table


def main(argv: list[str] | None = None) -> int:
    """Parse the arguments, run the job and write or show its result."""
    table = _job_table()
    parser = argparse.ArgumentParser(prog="binwise", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(table))
    parser.add_argument("tables", help="folder holding one <name>.parquet per table")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--run-ts", help="run stamp, 'YYYY-MM-DD HH:MM' (jobs that stamp rows)")
    parser.add_argument("--as-of", help="reference time, 'YYYY-MM-DD[ HH:MM]' (age reports)")
    parser.add_argument("--store", help="state store folder to keep using across runs")
    parser.add_argument("--checkpoint", help="checkpoint folder from which a stream goes on (streaming jobs)")
    parser.add_argument("--interval", help="keep running at this interval, e.g. '270 seconds' (streaming jobs)")
    parser.add_argument("--cycles", type=int, help="refreshes before scheduled_refresh returns; 0 for no end")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --output")
    args = parser.parse_args(argv)

    fn = table[args.job]
    params = inspect.signature(fn).parameters
    kwargs = {}
    if args.run_ts and "run_ts" in params:
        kwargs["run_ts"] = dt.datetime.fromisoformat(args.run_ts)
    if args.as_of and "as_of" in params:
        kwargs["as_of"] = dt.datetime.fromisoformat(args.as_of)
    if args.store and "store_root" in params:
        kwargs["store_root"] = args.store
    kwargs |= {k: v for k, v in (("checkpoint", args.checkpoint), ("interval", args.interval)) if v and k in params}
    if args.cycles is not None and "cycles" in params:
        kwargs["cycles"] = args.cycles or None

    spark = build_session(app_name=f"binwise-{args.job}")
    result = fn(spark, args.tables, **kwargs)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
