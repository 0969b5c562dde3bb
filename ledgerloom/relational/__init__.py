"""The relational history: flat tables with hex-encoded binary columns, and the jobs that keep them up to date."""
