"""Structured Streaming jobs: continuous loading of sales drops and landing-file profiling."""
