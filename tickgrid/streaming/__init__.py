"""Structured Streaming versions of the candle, dedupe and product jobs.

Each job reads a folder that files keep landing in, keeps its progress in a
streaming checkpoint, and adds every micro-batch to a
:class:`tickgrid.sources.store.BatchTable` through ``foreachBatch``. A replayed
micro-batch changes nothing there: after a stop, a restart resumes from the saved
progress and the stored result ends exactly as an uninterrupted run.
"""
