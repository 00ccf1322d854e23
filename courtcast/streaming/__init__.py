"""Incremental jobs built on Structured Streaming.

Each run processes the input files not seen by earlier runs with the same ``out_dir``, updates the
tables there and exits. Games can arrive several seasons late, so no watermark would be safe. The
jobs therefore persist their state in tables, which can grow beyond any executor's state store, and
process each micro-batch with the same skew-resistant operators as the batch jobs.
"""
