"""The warehouse jobs. Functions taking DataFrames do the work; ``*_job(spark, source_dir)``
functions read the feeds of one folder and run a whole job."""
