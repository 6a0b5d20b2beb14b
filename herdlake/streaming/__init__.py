"""Structured Streaming jobs: topic ingest, landed-file load, hourly and feature refresh.

Every job keeps a checkpoint (so a restart resumes without loss or repeats)
and writes each micro-batch idempotently: outputs are partitioned by the
micro-batch id and replaced with dynamic partition overwrite, so a batch
replayed after a failure rewrites its own files instead of adding copies.
"""
