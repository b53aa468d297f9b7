"""Data quality: declarative checks run as distributed aggregations, quarantine, profiling and consistency checks."""
