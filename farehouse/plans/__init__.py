"""Batch jobs that orchestrate sources and operators and handle writes, reporting and recovery."""
