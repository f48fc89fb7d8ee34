"""Text-to-SQL for ad-hoc questions: generation, validation, approval and read-only execution."""
