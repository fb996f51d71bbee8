"""Structured Streaming jobs that update tables incrementally as laps and samples arrive.

Corrections can arrive days or weeks late, so late data is never dropped by default. Small
aggregates use Spark's state store. Per-lap and per-sample state is stored in lake tables instead,
and each micro-batch recomputes only the affected keys. Every job resumes from its checkpoint in
the lake.
"""
