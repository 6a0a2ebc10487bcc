"""vellum: a PySpark-native data extraction and preparation library.

Collections are DataFrames; every operator is a DataFrame or Column function
that Catalyst can optimize. Jobs in :mod:`vellum.plans` compose the operators
into the end-to-end extraction, document, quality and status jobs.
"""

__version__ = "0.1.0"
