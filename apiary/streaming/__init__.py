"""Continuous ingestion of landed files and continuous warehouse refresh.

Landed files are read with Structured Streaming's file source: the checkpoint records
which files were committed, so a stopped query resumes after its last committed batch,
and files of committed batches are moved aside.  Each micro-batch is handled
in ``foreachBatch`` by the same cleaning and loading code as the batch jobs.  A batch
that is replayed after a failure adds nothing, because loads append only rows that the
raw table does not hold yet.
"""
