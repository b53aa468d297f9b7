"""Read, profile and ingest CSV extracts of varying layout and quality.

This package operates on a DataFrame of lines (`file_id`, `line_no`, `line_text`), so large files are partitioned
across tasks like any other table. `fleetlens.extracts.lines` builds that DataFrame from files on disk.
"""
