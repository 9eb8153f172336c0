"""Column expressions. Nothing here starts a job or shuffles."""
