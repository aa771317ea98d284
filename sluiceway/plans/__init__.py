"""Jobs and their stages. Each stage reads stored batches, writes its output and returns a report.

Every stage accepts any number of runs and processes them together in the same Spark jobs.
"""
