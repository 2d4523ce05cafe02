"""Column expressions shared by the jobs: missing-value tokens, strict parsing,
care-level canonicalisation, hourly-rate resolution, calendar keys and rates.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""
