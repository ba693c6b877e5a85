"""Batch jobs that write tables and documents, and return their output."""
