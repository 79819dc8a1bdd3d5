"""Structured Streaming jobs: parsing, scoring, monitoring and training as data arrives.

Each job stores its checkpoint and tables in one folder. When restarted with the same folder, it
resumes without losing or duplicating rows.
"""
