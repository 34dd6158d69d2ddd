"""Structured Streaming versions of the medallion jobs.

Each job reads the files appended to an upstream table (``readStream`` with a fixed schema), applies
the same DataFrame functions as the batch plans, and writes through a checkpoint so that a restart
resumes after the last committed micro-batch. Writes that replace or merge go through
``foreachBatch`` into a folder per micro-batch id, which is written once, so a replayed micro-batch
adds no rows twice.
"""
