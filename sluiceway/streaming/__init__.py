"""Structured Streaming jobs.

Each call processes all available data and returns. A later call with the same root directory
resumes from the checkpoint, so jobs can be scheduled at any frequency.
"""
