"""Monitoring of live feeds with Structured Streaming.

Each job stores its results and checkpoints in one output directory and resumes from there on
restart. Results are independent of restarts and micro-batch boundaries.
"""
