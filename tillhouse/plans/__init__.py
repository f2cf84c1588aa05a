"""Jobs that write to the warehouse.

A *step* is a function that takes an open transaction and returns row counts. ``Run.step`` executes a step,
commits its writes atomically and logs the attempt.
"""
