"""Spark jobs for course-site clickstream counters and text-stream word counts.

``functions`` builds columns, ``operators`` transforms DataFrames, ``sources``
and ``sinks`` read and write, ``streaming`` runs the jobs on live streams and
``plans`` runs them over stored tables.
"""

__version__ = "0.1.0"
