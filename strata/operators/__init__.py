"""Reusable relational steps: latest row per key, dense keys, percentiles, cleaning rules,
data-quality checks and checked broadcast lookups."""
