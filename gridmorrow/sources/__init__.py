"""Readers for landing-zone inputs, and readers and writers for job-managed tables."""
