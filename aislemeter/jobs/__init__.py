"""Batch jobs. Each writes its tables to named subfolders of the output folder and is safe to rerun."""
