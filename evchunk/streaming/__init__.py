"""Structured Streaming jobs: running histograms, run monitors and record upserts."""
