"""End-to-end flows: each function takes (spark, tables_dir) and returns a DataFrame.

Flows compose operators lazily; writing side outputs is left to the job
runners in :mod:`shiftcast.plans.jobs`.
"""
