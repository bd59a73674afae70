"""Apply one corpus operator to a folder of Parquet tables, and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from salescurve.llm import queries
from salescurve.session import build_session

JOBS = (
    queries.quality_scores,
    queries.toxicity_scores,
    queries.duplicate_groups,
    queries.benchmark_contamination,
    queries.personal_data,
    queries.target_likeness,
    queries.document_licenses,
    queries.archived_pages,
    queries.nearest_embeddings,
    queries.packed_pieces,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line."""
    parser = argparse.ArgumentParser(
        prog="python -m salescurve.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        summary = inspect.getdoc(job).partition("\n")[0]
        subparser = subparsers.add_parser(job.__name__, help=summary.replace("%", "%%"))
        subparser.add_argument(
            "--source", required=True, help="the folder of <table>.parquet"
        )
        subparser.add_argument(
            "--destination", required=True, help="a folder that is yet to be made"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(build_session(), args.source).write.parquet(args.destination)


if __name__ == "__main__":
    main()
