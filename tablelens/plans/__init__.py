"""Batch jobs that write their results to an output folder and can be restarted after an interruption."""
