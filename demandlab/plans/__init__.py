"""Whole jobs.  Each public function takes a SparkSession and the folder holding
the input tables and returns a DataFrame; jobs that publish a result table write
it under the session's output folder first (see :mod:`demandlab.session`)."""
