"""Structured Streaming jobs: incremental staging ingest, alerts and running aggregates.

Every job reads a folder of arriving raw files, keeps its progress in a
checkpoint folder and runs with an ``availableNow`` trigger, so a scheduler
can start it, stop it and start it again: each run resumes where the last
committed batch ended.
"""
