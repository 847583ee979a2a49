"""Command-line interface for the corpus jobs: `python -m blotter.llm JOB DATA_DIR [options]`."""

import sys

from blotter.cli import main
from blotter.llm import queries

JOBS = (
    queries.quality_verdicts,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.license_findings,
    queries.near_duplicates,
    queries.repeated_passages,
    queries.benchmark_contamination,
    queries.pseudonymized_documents,
    queries.formatted_conversations,
    queries.tokenized_documents,
)

if __name__ == "__main__":
    sys.exit(main(jobs={job.__name__: job for job in JOBS}))
