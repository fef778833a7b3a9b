"""Reusable column expressions that define the business rules shared by all jobs."""
