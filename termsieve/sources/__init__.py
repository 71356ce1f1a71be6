"""Readers and writers for tables, JSON Lines exports, stopword lists and reports."""
