"""Restartable batch jobs that persist their results."""
