"""Built-in jobs. Each takes a SparkSession and a directory of tables, and returns a DataFrame.

Jobs never modify their input directory. Jobs that persist output write it to ``target`` (by default a new directory
under ``spark.checkpoint.dir``) and return the data read back from there. Jobs that compare a warehouse with its source
documents accept a ``source`` path for documents stored outside the input directory.

If a job's result can be expressed in SQL, the ``<JOB>_SQL`` constant below it holds a reference query in DuckDB's
dialect. The library does not run these queries; the tests use them to verify each job's output.
"""
