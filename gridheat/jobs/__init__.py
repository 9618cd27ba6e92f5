"""Batch jobs that read and write files: the two analyses, task lists, backfills and stored tables."""
