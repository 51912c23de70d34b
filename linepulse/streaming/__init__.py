"""Structured Streaming jobs that incrementally update tables as files land in the input tables.

Each job stores its checkpoint and tables under ``output_dir`` and returns a snapshot of its result when it stops.
Restarting with the same folder resumes from the checkpoint. By default, results do not depend on micro-batch
boundaries, arrival order or lateness.
"""
