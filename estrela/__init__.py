"""estrela: a star-schema warehouse for car-insurance extracts, built on Spark.

``functions`` holds column expressions, ``operators`` the reusable DataFrame
operators, ``sources`` the readers, writers and publishing, ``plans`` the
dimensions, facts, marts and reports, ``streaming`` the streaming claims fact,
and ``jobs`` one ``(spark, folder)`` entry point per table or report.
"""
