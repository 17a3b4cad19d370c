"""innsight: hotel sensor, energy and reservation analytics as Spark jobs.

Every job is a function from DataFrames to a DataFrame, computed for all rooms
at once; a room, lamp or time interval is an ordinary filter on top.  The
``sources`` package loads and cleans the input tables, ``functions`` holds
Column expressions (power models, policies, scaling), ``operators`` holds
reusable relational building blocks (as-of lookups, time grids, sliced
windows, splits, metrics), ``plans`` holds the jobs themselves and
``streaming`` their Structured Streaming forms.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
