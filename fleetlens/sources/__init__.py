"""Readers and writers for input tables, the registry CSV, result tables and incremental tables."""
