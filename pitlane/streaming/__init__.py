"""Structured Streaming versions of the live lap and pit-stop jobs."""
