"""Column expressions shared by the jobs: time parsing, rounding, labels, hashing."""
