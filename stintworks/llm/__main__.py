"""Run a text job from the command line: ``python -m stintworks.llm JOB SOURCE_DIR SAVE_AS``."""

import argparse
from collections.abc import Sequence

from stintworks.llm import jobs
from stintworks.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        jobs.url_verdicts,
        jobs.toxicity_scores,
        jobs.token_digests,
        jobs.duplicate_groups,
        jobs.repeated_passages,
        jobs.benchmark_leaks,
        jobs.near_duplicate_groups,
        jobs.document_shards,
        jobs.quality_sample,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the named job and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="stintworks.llm", description="Prepare training text."
    )
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("source_dir", help="the folder of tables")
    parser.add_argument("save_as", help="a new folder for the result")
    parser.add_argument(
        "--master", help="Spark master (default: as given to spark-submit)"
    )
    args = parser.parse_args(argv)
    result_df = JOBS[args.job](build_session(args.master), args.source_dir)
    result_df.write.parquet(args.save_as)


if __name__ == "__main__":
    main()
