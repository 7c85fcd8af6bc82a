"""Batch jobs: a job file names inputs, steps and outputs; a run writes an audit trail."""

__all__ = [
]
