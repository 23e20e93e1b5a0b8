"""Predefined queries over a study that has been loaded into Parquet tables; see `study.Study`.

Each query takes a SparkSession and the study folder and returns a DataFrame. Queries that run a job write
its output to a new folder under `spark.checkpoint.dir`; call the job directly to choose the output path.
"""
