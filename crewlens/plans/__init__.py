"""Restartable batch jobs that read inputs, apply the library's transformations and write tables."""
