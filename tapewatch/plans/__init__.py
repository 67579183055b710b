"""Batch jobs and reports over stored tables."""
