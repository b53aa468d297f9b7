"""Batch jobs that produce a report, result directories and chart tables from the registry CSV."""
