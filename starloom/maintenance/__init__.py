"""In-place warehouse maintenance jobs: upserts, corrections, incremental loads and repairs."""
