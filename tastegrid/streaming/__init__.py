"""Streaming jobs.

Each job reads new files from a table's directory, incrementally updates a result table in its own ``output_dir``, and
returns that table on termination. Rerun it with the same ``output_dir`` to process new files or resume after any
interruption, with exactly-once guarantees. Late data is never dropped. ``runner`` sets the trigger and batch size.
"""
