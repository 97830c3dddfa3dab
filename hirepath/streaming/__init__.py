"""Structured Streaming versions of the ingest and the running reports.

Each stream reads the stage-event log as it lands (late and repeated deliveries included) and
keeps its result in storage. Progress and state live in a checkpoint folder, and every batch is
written idempotently, so a stopped stream resumes where it left off without loss or double
counting.
"""
