"""Reports, data quality checks and models. All take DataFrames, so they run on stored tables or an archive.

Every sort ends with tie-breaker columns. Otherwise Spark would send all tied rows to a single task.
"""
