"""Structured Streaming jobs that incrementally update stored tables.

Filings can arrive months late and must still be processed, so no job uses a watermark. Each job keeps its
checkpoint inside its store, so restarting it on the same store resumes where it stopped.
"""
