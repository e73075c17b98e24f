"""Jobs that apply the operators to the crash, flight and traffic-count tables.

A job is a function ``(spark, source, ...) -> DataFrame``. ``source`` is the directory containing the input
tables or, for a single-table job, the path to that table. Jobs that also write tables, models or reports
accept an ``output_dir``, which defaults to a new subdirectory of the cluster's shared directory.
"""
