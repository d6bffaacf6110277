"""Structured Streaming jobs over landed pages, object versions and key lists.

Every job reads its source as a file stream, keeps its progress and state
in a checkpoint folder, and writes through an exactly-once sink (Spark's
file sink, or micro-batches written once by batch id). Run with an
``availableNow`` trigger it processes everything landed so far and stops;
started again with the same folders it resumes where it stopped.
"""
