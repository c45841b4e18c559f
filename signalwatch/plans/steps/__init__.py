"""Individual steps of the two monitoring jobs, exposed as standalone jobs.

Use these to debug an assessment or chart. Each returns one step's intermediate result for the
entire input, computed by the same code as the full job.
"""
