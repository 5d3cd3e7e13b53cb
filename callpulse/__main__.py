"""Run one job from the command line and write its result.

    spark-submit --py-files callpulse.zip -m callpulse availability_daily /data/reports /out/availability \
        --start 2026-03-01 --end 2026-03-31

Results with a ``ts_to_date`` column are written partitioned by day, replacing
exactly the days of the range; other results replace the output folder.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from callpulse import jobs
from callpulse.functions.rules import day_in_range
from callpulse.plans.refresh import WRITTEN_ORDER
from callpulse.plans.storage import empty_stale_days, replace_days
from callpulse.session import build_session


HELPERS = ("load",)  # functions of the jobs module that build inputs rather than results


def _runnable(fn) -> bool:
    params = list(inspect.signature(fn).parameters.values())
    return ([p.name for p in params[:2]] == ["spark", "tables_dir"]
            and all(p.default is not inspect.Parameter.empty for p in params[2:]))


def job_names() -> list[str]:
    """Jobs that run from the tables alone (every other parameter has a default)."""
    return sorted(name for name, fn in vars(jobs).items()
                  if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
                  and name not in HELPERS and _runnable(fn))


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="callpulse", description="Compute one API-call monitoring metric.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("tables_dir", help="folder holding reports_<family>.parquet for the families")
    parser.add_argument("output", help="folder to write the result to (Parquet)")
    parser.add_argument("--start", help="first reporting day, inclusive (YYYY-MM-DD)")
    parser.add_argument("--end", help="last reporting day, inclusive (YYYY-MM-DD)")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)

    fn = getattr(jobs, args.job)
    params = inspect.signature(fn).parameters
    kwargs = {k: getattr(args, k) for k in ("start", "end") if k in params and getattr(args, k)}
    spark = build_session(args.master)
    result = fn(spark, args.tables_dir, **kwargs)
    if "ts_to_date" in result.columns:
        empty_stale_days(spark, result, args.output, day_in_range("ts_to_date", args.start, args.end))
        replace_days(result, args.output, order=WRITTEN_ORDER.get(args.job, ()))
    else:
        result.write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
