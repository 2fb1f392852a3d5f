"""End-to-end batch jobs that read their input and write their results to a folder."""
