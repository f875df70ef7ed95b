"""Structured Streaming versions of the jobs, which process input files incrementally as they arrive.

Late data is always accepted, so there are no watermarks. Each stream's result is independent of arrival
order, micro-batch size and the number of restarts.
"""
