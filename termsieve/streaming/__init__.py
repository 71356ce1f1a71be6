"""Structured Streaming jobs.

Each job takes a streaming DataFrame and an output directory, and returns a writer on which
the caller sets a trigger. Checkpoints are stored in the same directory, so a restarted
job resumes where it stopped. No job drops late data.
"""
