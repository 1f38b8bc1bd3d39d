"""Batch jobs that write text reports, publish to topics and maintain tables."""
