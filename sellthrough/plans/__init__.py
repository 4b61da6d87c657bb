"""End-to-end batch jobs with caller-supplied input and output locations."""
