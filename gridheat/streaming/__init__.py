"""Structured Streaming jobs that incrementally update stored results as trips arrive.

These jobs do not use watermarks: records can arrive weeks late or have incorrect timestamps, and all must be counted.
Results are stored in partitioned tables, and each micro-batch rewrites only the affected partitions.
"""
