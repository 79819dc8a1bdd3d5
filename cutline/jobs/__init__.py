"""File-based batch jobs with checkpointed progress and idempotent retries."""
