"""Validation plans for each form, and the analyses that determine which checks to run."""
