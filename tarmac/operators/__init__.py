"""DataFrame transforms answering the flight questions.

Each operator takes DataFrames (and plain parameters) and returns a
DataFrame.  None of them triggers a Spark action.
"""
