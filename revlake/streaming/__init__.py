"""Structured Streaming forms of the ingest and the incremental models.

Every stream reads a file source, keeps its progress in a checkpoint
location (so a restart resumes where it stopped) and writes through
``foreachBatch`` into the same durable tables the batch jobs use.  They run
with ``trigger(availableNow=True)``: each start processes everything that has
arrived and stops when nothing new remains.
"""
