"""Streaming and restartable incremental jobs.

Streams read table folders with Structured Streaming, keep their progress in
a checkpoint folder and write through idempotent sinks, so a stopped job
resumes where it committed without losing or repeating input.
"""
