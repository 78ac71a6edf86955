"""The jobs: bronze, staging, silver and gold tables, reports, quality checks and batches."""
