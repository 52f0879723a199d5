"""Column expressions shared by the jobs (rounding, time arithmetic, grading)."""
