"""Streaming jobs that process new input files using the batch jobs' expressions and models."""
