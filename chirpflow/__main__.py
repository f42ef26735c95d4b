"""Run one job from the command line and write its result as Parquet.

    python -m chirpflow social.home_feeds /data/tables /data/out/home_feeds

The job is ``<module>.<name>`` from ``chirpflow.plans``; it reads the tables
under the base folder. ``--show N`` prints N rows instead of writing.
"""

from __future__ import annotations

import argparse
import importlib
import sys

from chirpflow.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="chirpflow", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="plans module and job, e.g. messages.english_word_count")
    parser.add_argument("base", help="folder holding the tables as <name>.parquet")
    parser.add_argument("output", nargs="?", help="where to write the result (Parquet)")
    parser.add_argument("--show", type=int, default=0, help="print this many rows instead")
    parser.add_argument("--mode", default="errorifexists", help="save mode for the output")
    args = parser.parse_args(argv)
    module_name, _, job_name = args.job.partition(".")
    try:
        job = getattr(importlib.import_module(f"chirpflow.plans.{module_name}"), job_name)
    except (ImportError, AttributeError):
        parser.error(f"unknown job {args.job!r}")
    if not args.output and not args.show:
        parser.error("give an output folder or --show")
    spark = build_session(f"chirpflow {args.job}")
    result = job(spark, args.base)
    if args.show:
        result.show(args.show, truncate=False)
    else:
        result.write.mode(args.mode).parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
