"""Distributed algorithms shared across jobs."""
