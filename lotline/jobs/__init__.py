"""End-to-end batch jobs: crawl, publish, backfill, index and answer. Each takes its directories as arguments."""
