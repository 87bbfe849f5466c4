"""Structured Streaming jobs: ingest, catalogue and indicator streams.

Each stream reads landed files with a file source and applies the batch operators
per micro-batch in ``foreachBatch``. Outputs go through a :class:`BatchLedger`, which
makes a replayed micro-batch (after a restart from the checkpoint) a no-op.
"""
