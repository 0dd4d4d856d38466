"""Command line: run one job over a tables folder and write or show its result.

    python -m graphloom JOB TABLES_DIR [--out FOLDER] [--format parquet|csv|json] [--show N]
        [--limit N] [--files PATH ...] [--sources NAME ...] [--sinks NAME ...]

JOB is a function name of ``graphloom.jobs`` (for example ``corpus_edge_kinds``).
Without ``--out`` the first rows are shown. The options of the second line are for the
jobs that take an argument of that name, as extraction takes the first files only or named ones.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from graphloom import jobs


#: Arguments of jobs that can be given on the command line.
JOB_OPTIONS = ("limit", "files", "sources", "sinks")


def job_names() -> list[str]:
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ == jobs.__name__ and not name.startswith("_"):
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"] and set(params[2:]) <= set(JOB_OPTIONS):
                names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="graphloom", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("tables_dir")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--limit", type=int)
    for option in ("files", "sources", "sinks"):
        parser.add_argument(f"--{option}", nargs="+")
    args = parser.parse_args(argv)
    job = getattr(jobs, args.job)
    options = {name: getattr(args, name) for name in JOB_OPTIONS if getattr(args, name) is not None}
    for name in options.keys() - inspect.signature(job).parameters.keys():
        parser.error(f"{args.job} takes no --{name}")
    spark = SparkSession.builder.appName(f"graphloom-{args.job}").getOrCreate()
    df = job(spark, args.tables_dir, **options)
    if args.out:
        writer = df.write.mode("overwrite")
        if args.format == "csv":
            writer.option("header", "true").csv(args.out)
        else:
            getattr(writer, args.format)(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
