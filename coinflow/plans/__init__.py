"""Whole jobs over a folder of archived feeds: each function reads the feeds
it needs, composes the operators and returns the result DataFrame."""
