"""Structured Streaming jobs that keep the pipeline's tables current as detections arrive.

Running totals live in Spark's state store; each micro-batch writes out the ones
it changed.  Spark replays an unfinished batch with the same input after a
restart, and what it writes again is recognised, so every input row counts
exactly once.

Every ``start_*`` function takes ``every``: ``None`` processes what is
available and stops (the query functions use this), an interval such as
``"30 seconds"`` keeps the query running on a processing-time trigger.
"""
