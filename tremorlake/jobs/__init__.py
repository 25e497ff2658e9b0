"""Idempotent batch jobs that write to the warehouse. Reruns create no duplicates."""
