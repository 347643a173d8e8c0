"""Command-line interface: ``python -m tablefeed list`` and ``python -m tablefeed run JOB DATA_DIR``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from tablefeed.catalog import all_jobs
from tablefeed.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    jobs = all_jobs()
    parser = argparse.ArgumentParser(
        prog="tablefeed",
        description="Run jobs over partitioned logs and audited sinks.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="describe every job")
    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument("job", choices=jobs, metavar="JOB")
    run_parser.add_argument(
        "data_dir", help="the folder that holds <table>.parquet for each input table"
    )
    run_parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it, its first rows are shown",
    )
    args = parser.parse_args(argv)

    if args.command == "list":
        for job in jobs.values():
            print(f"{job.name:30}{job.summary}")
        return
    result_df = jobs[args.job].run(build_session(), args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)


if __name__ == "__main__":
    main()
