"""Views of the jobs' intermediate results, for tracing a value back to its source.

Each view runs the same operators as the jobs on the full input, but stops at an intermediate step.
"""
