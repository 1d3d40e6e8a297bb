"""Idempotent batch jobs that move bars from one layer to the next."""
