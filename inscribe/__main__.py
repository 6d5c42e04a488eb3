"""Command line: ``spark-submit -m inscribe ...`` or ``python -m inscribe ...``.

    python -m inscribe refresh RAW_DIR ROOT [--as-of 2027-01-01T00:00:00+00:00]
    python -m inscribe run JOB RAW_DIR OUT_PATH [--format parquet]
    python -m inscribe list

``refresh`` runs (or resumes) every layer; ``run`` computes one job or report
and writes it to OUT_PATH, replacing previous content.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from inscribe import config
from inscribe.plans import changes, exports, jobs, refresh


def job_table() -> dict:
    """Job name -> function of ``(spark, raw_dir)``."""
    table = {n[: -len("_job")]: getattr(jobs, n) for n in dir(jobs) if n.endswith("_job")}
    for module in (exports, changes):
        table.update({n[: -len("_job")]: getattr(module, n) for n in dir(module) if n.endswith("_job")})
    return table


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="inscribe")
    sub = parser.add_subparsers(dest="command", required=True)
    r = sub.add_parser("refresh", help="run all layers")
    r.add_argument("raw_dir")
    r.add_argument("root")
    r.add_argument("--as-of", default=config.DEFAULT_AS_OF.isoformat())
    r.add_argument("--resume", action="store_true", help="continue a stopped run of the same data and as-of time")
    j = sub.add_parser("run", help="compute one job and write it")
    j.add_argument("job")
    j.add_argument("raw_dir")
    j.add_argument("out_path")
    j.add_argument("--format", default="parquet")
    sub.add_parser("list", help="list the jobs")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(job_table())))
        return 0
    spark = SparkSession.builder.appName(f"inscribe-{args.command}").getOrCreate()
    if args.command == "refresh":
        refresh.refresh_all_layers(spark, args.raw_dir, args.root, args.as_of, resume=args.resume).show(truncate=False)
    else:
        table = job_table()
        if args.job not in table:
            parser.error(f"unknown job {args.job!r}; see 'list'")
        table[args.job](spark, args.raw_dir).write.mode("overwrite").format(args.format).save(args.out_path)
    return 0


if __name__ == "__main__":
    sys.exit(main())
