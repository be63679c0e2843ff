"""Run a corpus job by name: python -m sparkmart.llm JOB SOURCE_DIR."""

from sparkmart.cli import main
from sparkmart.llm import queries

JOBS = (
    queries.archived_pages,
    queries.toxicity_scores,
    queries.exact_duplicates,
    queries.near_duplicates,
    queries.without_repeated_lines,
    queries.benchmark_overlaps,
    queries.personal_data,
    queries.piece_round_trip,
    queries.token_length_histogram,
    queries.balanced_shards,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
