"""Explicit schemas, input tables and storage for job output."""
