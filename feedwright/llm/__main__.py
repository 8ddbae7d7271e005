"""Run one corpus job from the command line: ``python -m feedwright.llm JOB --data-dir FOLDER``."""

import argparse
from collections.abc import Sequence

from feedwright.llm.queries import JOBS
from feedwright.session import build_session
from feedwright.workspace import temporary_workspaces


def main(argv: Sequence[str] | None = None) -> None:
    jobs = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(
        prog="feedwright.llm",
        epilog="\n".join(f"{name:23}{job.__doc__}" for name, job in jobs.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=jobs, metavar="JOB")
    parser.add_argument(
        "--data-dir", required=True, help="the folder of the tables that the job reads"
    )
    parser.add_argument("--output", help="a new folder for the result")
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    args = parser.parse_args(argv)
    with temporary_workspaces():
        result = jobs[args.job](
            build_session(f"feedwright {args.job}", args.master), args.data_dir
        )
        if args.output:
            result.write.parquet(args.output)
        else:
            result.show(truncate=60)


if __name__ == "__main__":
    main()
