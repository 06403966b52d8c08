"""Run one stored-table job: ``python -m streamtally JOB DATA_DIR [--out PATH] [--show N]``.

On a cluster, submit this file with the package zipped in ``--py-files``.

With ``--out`` the result is written as Parquet; otherwise the first rows are
printed. Use ``--list`` to see the job names.
"""

from __future__ import annotations

import argparse

from streamtally.plans.catalog import JOBS
from streamtally.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="streamtally")
    parser.add_argument("job", nargs="?", choices=sorted(JOBS))
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return
    if not args.data_dir:
        parser.error("DATA_DIR is required")
    spark = build_session(f"streamtally-{args.job}")
    result = JOBS[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
