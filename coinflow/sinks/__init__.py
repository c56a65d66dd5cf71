"""Sinks that send index actions to a search service."""
