"""Scheduled pipelines that process laps through the bronze, silver and gold layers."""
