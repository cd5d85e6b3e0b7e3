"""Named queries. Each takes a SparkSession and a directory of input tables and returns a DataFrame.

The input directory is never modified. A query that shows the effect of a job runs that job in a scratch directory
under `spark.checkpoint.dir` and returns the job's output.

Most queries have an equivalent DuckDB `.sql` file in the same package; see the `specification` module.
"""
