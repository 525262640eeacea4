"""wayfare: Spark analyses of airline on-time records and bike-share trips.

The package is a set of functions from DataFrames to DataFrames:

* ``sources``   typed table readers, raw CSV line parsing, lookup loading;
* ``functions`` column expressions (range labels, wall-clock dates, CSV fields);
* ``operators`` reusable relational steps (filters, lookups, counting, top-k, graphs);
* ``plans``     the flight and trip analyses built from those steps;
* ``sinks``     report text, binned output and report read-back;
* ``streaming`` file-by-file ingestion with durable progress and event-time rules;
* ``jobs``      each analysis as ``job(spark, tables_dir)`` over a folder of tables.

Run an analysis from the command line with ``python -m wayfare``.
"""

__version__ = "0.1.0"
