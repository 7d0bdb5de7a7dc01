"""Restartable batch jobs that read from a source location and write their results."""
