"""End-to-end jobs.  Each public ``run_*`` function takes ``(spark, data_dir)``
(the folder holding the input tables) plus keyword parameters, and returns a
DataFrame.  Jobs that also write results take an ``out_dir``; by default they
write under the cluster's shared folder (``spark.checkpoint.dir``)."""
