"""Command-line interface for corpus jobs: ``python -m linepulse.llm JOB --input DIR --output DIR``."""

import argparse
import inspect
from collections.abc import Sequence

from linepulse.llm import queries
from linepulse.session import start_session
from linepulse.sources.formats import write_parquet

JOBS = (
    queries.exact_dedup,
    queries.substring_dedup,
    queries.simhash_dedup,
    queries.licence_scan,
    queries.benchmark_decontamination,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.balanced_sharding,
    queries.bpe_round_trip,
    queries.token_files,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and write its result as Parquet to ``<output>/<job>``."""
    parser = argparse.ArgumentParser(
        prog="linepulse.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            job.__name__, help=description.partition("\n")[0], description=description
        )
        subparser.add_argument(
            "--input", required=True, help="the folder with the input tables"
        )
        subparser.add_argument("--output", required=True, help="the folder for results")
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    job = args.job
    writes_files = "output_dir" in inspect.signature(args.job).parameters
    job_dirs = (args.input, args.output) if writes_files else (args.input,)
    write_parquet(
        job(start_session(f"linepulse {job.__name__}"), *job_dirs),
        f"{args.output}/{job.__name__}",
    )


if __name__ == "__main__":
    main()
