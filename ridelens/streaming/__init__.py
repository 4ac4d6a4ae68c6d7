"""Incremental (Structured Streaming) versions of the ingest and report jobs.

Every job reads a folder of arriving files with a fixed schema, keeps its
progress (and any running state) in a checkpoint folder and runs with an
``availableNow`` trigger: it processes everything that has arrived, stops,
and resumes from the checkpoint the next time it is started.  Outputs are
written so that replaying a micro-batch after a failure rewrites the same
files instead of adding rows twice.
"""
