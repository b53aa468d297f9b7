"""Change data capture (CDC) feed processing: incremental table maintenance and historical analysis."""
