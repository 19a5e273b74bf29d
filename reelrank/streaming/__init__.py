"""Structured Streaming jobs. Each can be stopped and restarted without data loss or duplicates.

A job function processes the input files that are new since its last run in the same ``output_dir``
and returns the cumulative result. If ``every`` is set, it keeps polling for new files instead. To
use another source, such as a message queue, pass a streaming DataFrame to the job class's ``start``
method.
"""
