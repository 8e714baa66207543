"""Batch jobs over whole feeds; each takes (spark, source folder)."""
