"""Table-level jobs: cleaning, windows, ranking, reports, statistics and more."""
