"""Jobs: each reads the tables under a root folder and returns a DataFrame.

Jobs that the pipelines write (ingested tables, the history feature table,
rankings, reports, the model) write into a fresh run folder and return the
table read back from it, so later steps start from the stored result rather
than recomputing the plan.
"""
