"""Run a training-data job on the tables in a directory. See `python -m civiclake.llm --help`."""

import argparse
import inspect
from collections.abc import Sequence

from civiclake.llm import jobs
from civiclake.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        jobs.repeated_spans,
        jobs.token_counts,
        jobs.document_licenses,
        jobs.quality_grades,
        jobs.formatted_conversations,
        jobs.piece_round_trips,
        jobs.benchmark_leaks,
        jobs.near_duplicate_groups,
        jobs.texts_without_boilerplate,
        jobs.nearest_embeddings,
        jobs.benchmark_search_results,
        jobs.toxicity_scores,
        jobs.embedding_clusters,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="civiclake.llm",
        epilog="\n".join(
            f"{name}: {inspect.getdoc(job).splitlines()[0]}"
            for name, job in JOBS.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="job", help="one of the jobs below"
    )
    parser.add_argument("data", help="folder with the tables that the job reads")
    parser.add_argument("output", help="new folder for the result, as Parquet")
    arguments = parser.parse_args(argv)
    JOBS[arguments.job](build_session(), arguments.data).write.parquet(arguments.output)


if __name__ == "__main__":
    main()
