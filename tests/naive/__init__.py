"""Naive single-machine reference implementations of the jobs, sharing no code with the library."""
