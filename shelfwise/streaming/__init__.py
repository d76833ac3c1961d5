"""Structured Streaming jobs that keep the planner's tables current.

Every job reads its source with ``readStream``, keeps its progress in a
checkpoint folder and writes with an exactly-once sink: the file sink for
appended rows, or ``foreachBatch`` writes that store absolute values and are
therefore idempotent when a batch is replayed after a failure.  Stopping a
job at any point and starting it again with the same checkpoint loses and
doubles nothing.
"""
