"""Data profiling for raw laps and data quality audits for cleaned laps."""
