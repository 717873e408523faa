"""Batch jobs that chain operators, then write, validate and publish the results."""
