"""Batch jobs intended to run on a schedule. Each takes its paths as arguments and is safe to rerun."""
