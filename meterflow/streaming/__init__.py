"""Structured Streaming jobs that ingest deliveries from landing directories.

Each job stores its checkpoint and tables in its ``output`` directory and resumes from there. By
default it processes all available data and stops, which suits scheduled runs; pass
``TriggerSettings`` with an interval to keep it running.
"""
