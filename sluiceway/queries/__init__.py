"""Built-in jobs and reports for a churn snapshot, each with the signature ``(spark, folder)``.

Queries that can be expressed in plain SQL have a reference implementation in
``sql/<function name>.sql``, and the tests compare the two results.
"""
