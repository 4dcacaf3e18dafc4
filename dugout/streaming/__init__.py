"""Structured Streaming jobs over arriving plays and finished games.

Each job reads a folder of Parquet files as a stream with the declared
schema, keeps its state in a checkpoint folder (so a restart resumes without
loss or double counting) and writes to Parquet sinks. Results do not depend
on arrival order or batch boundaries: de-duplication and aggregation are
keyed by content, never by position in the stream.
"""
