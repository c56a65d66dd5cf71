"""Column expressions used by the jobs: strict JSON decoding, time buckets,
record ordering and payload timestamp parsing.  All are built-in Spark
expressions, so they run inside whole-stage code generation."""
