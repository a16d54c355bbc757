"""DataFrame-to-DataFrame operators over game logs.

Every operator is lazy: it builds a plan and returns a DataFrame; the caller
runs the action.  Operators take column names as parameters so the same code
serves every position table.
"""
