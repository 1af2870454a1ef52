"""Ready-to-run jobs over a directory of tables.

Every public function in these modules is a job: it takes a SparkSession and the data directory, and
returns its result. Jobs that also write files accept an `output_dir`, which defaults to a new
subdirectory of `spark.checkpoint.dir`. The reference queries in `sql/` define the exact results.
"""
