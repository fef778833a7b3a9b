"""Batch jobs that read and update a warehouse. Each job is atomic and safe to rerun."""
