"""roadtime: road-link travel-time analytics on Apache Spark.

The package turns a directed road network (one row per link) and vehicle
traversal records (one row per vehicle crossing a link) into time-windowed
traffic tables, neighbourhood features, training tables, regression models
and accuracy reports. Every job is a plain function from DataFrames (or a
folder of Parquet tables) to a DataFrame, so Catalyst plans and runs it and
the same code serves a laptop and a cluster.

Sub-packages:

* ``sources``    readers, writers and schema conformance of the tables
* ``functions``  column expressions (windows, text parsing, clock text, flags)
* ``operators``  reusable DataFrame operators (windows, network graph,
                 occupancy, data quality, cohorts, scoring, sketches)
* ``models``     feature vectors, MLlib learners, importances
* ``plans``      end-to-end jobs, one function per job
* ``streaming``  Structured Streaming and incremental versions of the jobs
"""

__version__ = "0.1.0"
