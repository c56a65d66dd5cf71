"""Structured Streaming jobs: live window statistics, block valuation,
rejects, landing, first sightings and the live index job."""
