"""Batch jobs: loading, archiving, indexing, quality reports and dashboard tables."""
