"""Column expressions shared by the jobs: exact decimals, calendar keys and CSV fields."""
