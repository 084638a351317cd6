"""Structured Streaming jobs.

Each job stores its tables and checkpoint in ``out_dir``. Rerun it with the same folder to resume
from the checkpoint or to process newly arrived files.
"""
