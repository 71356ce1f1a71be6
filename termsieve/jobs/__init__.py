"""Batch jobs that read input paths and write reports, tables and models."""
