"""Table steps: cleaning stages, deduplication, crawl bookkeeping, brands, reports."""
