"""Silver layer: transforms raw laps into typed, deduplicated laps."""
