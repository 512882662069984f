"""Run one job from the command line.

    python -m starling JOB FOLDER [--master local[8]] [--show N]

FOLDER holds the delivered tables (carsales_raw.parquet, watermarks.parquet,
gold_*.parquet). The job's result is counted and its first rows printed;
jobs that publish tables do so under spark.checkpoint.dir.
"""

from __future__ import annotations

import argparse

from starling.registry import JOBS
from starling.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m starling", description="Run one star-schema job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("folder")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    result = JOBS[args.job](spark, args.folder)
    print(f"{args.job}: {result.count()} rows")
    result.show(args.show, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
