"""Trip operators: staging, merges, quality checks, summaries and diagnostics."""
