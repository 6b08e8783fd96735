"""NumPy kernels that run inside Spark tasks, on one Arrow batch at a time.

They implement the few steps that Spark's built-in functions cannot express. Joins, grouping and
partitioning are handled by the calling operators.
"""
