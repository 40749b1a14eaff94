"""Structured Streaming forms of the pipeline.

The landing zone is read as a file stream; each micro-batch holds one or
more whole delivery windows.  Gold is maintained in ``foreachBatch`` with
the same operators as the batch jobs, applying the windows of a micro-batch
in order as separate loads, and committing through the Gold store so that a
redone micro-batch writes nothing twice.  No watermark is used: a late quote
is always loaded, never dropped.
"""
