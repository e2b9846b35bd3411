"""Structured Streaming forms of the ingest.

Landed files are read with ``readStream``; each micro-batch runs the batch
transformations in ``foreachBatch`` and writes its output under its batch
id, so a replayed batch overwrites its own output and nothing is counted
twice.  Progress lives in the stream checkpoint, bucket state in versioned
tables on the shared folder.
"""
