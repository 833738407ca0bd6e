"""Staging tables, reports, profiling checks and the refresh job."""
