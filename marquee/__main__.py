"""Run one job from the command line (also usable as a spark-submit entry point).

    python -m marquee <job> <tables_dir> [--output PATH] [--show N]

With ``--output`` the result is written as Parquet to a new folder; otherwise
the first rows are shown. ``python -m marquee --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import inspect

from marquee import jobs


def available_jobs() -> dict:
    """Public job functions of ``marquee.jobs`` taking (spark, tables_dir)."""
    out = {}
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", None) != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "root"]:
            out[name] = fn
    return out


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="marquee", description="Run a live-event listings job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(registry.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return
    if args.job not in registry or not args.tables_dir:
        parser.error("give a job name from --list and a tables folder")
    from pyspark.sql import SparkSession

    from marquee.session import prepare

    spark = prepare(SparkSession.builder.appName(f"marquee-{args.job}")
                    .config("spark.ui.enabled", "false").getOrCreate())
    result = registry[args.job](spark, args.tables_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=80)


if __name__ == "__main__":
    main()
