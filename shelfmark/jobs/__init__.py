"""Batch jobs that take input and output paths, write tables and return run reports."""
