"""Car telemetry analysis: speed traces, per-lap summaries, braking zones and corners."""
