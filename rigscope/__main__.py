"""Run one job from the command line or spark-submit.

    spark-submit --py-files rigscope.zip -m rigscope JOB FOLDER [--out PATH] [--show N]

JOB is a function of :mod:`rigscope.plans.archive`, :mod:`rigscope.plans.recordings`
or :mod:`rigscope.plans.live`; FOLDER holds the input tables as
``<name>.parquet``.  The result is written as Parquet to ``--out`` or, with
``--show``, its first rows are printed.  The session comes from the launcher's
configuration; ``spark.checkpoint.dir`` must name a shared folder.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from rigscope.plans import archive, live, recordings

MODULES = (archive, recordings, live)


def jobs() -> dict:
    """Every public job: a function taking (spark, folder, ...)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if (not name.startswith("_") and fn.__module__ == module.__name__
                    and params[:2] == ["spark", "folder"]):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="rigscope", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("folder")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=0, help="print the first N rows")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"rigscope-{args.job}").getOrCreate()
    result = available[args.job](spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)


if __name__ == "__main__":
    main()
