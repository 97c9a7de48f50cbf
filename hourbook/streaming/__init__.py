"""Structured Streaming versions of the weekly report and the upload parser."""
