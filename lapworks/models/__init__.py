"""Ratings, graph analysis and fitted models over laps and results."""
