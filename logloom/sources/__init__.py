"""Readers for log tables and text logs, and writers for result tables."""
