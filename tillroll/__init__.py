"""tillroll: point-of-sale analytics on Spark.

Raw register files become a typed sales table; sales reports, audits,
basket analytics and live-feed jobs are plain DataFrame transformations that
Catalyst plans and Spark distributes.  Subpackages:

* ``functions``  column expressions shared by every job (field parsing,
  strict integers, white-space folding, sale dates, code labels)
* ``sources``    readers for register files, the lines table and the typed
  tables, plus skew-safe line numbering and typed ingest
* ``operators``  DataFrame-to-DataFrame building blocks (cleaning, sales
  reports, aggregates, time series, baskets, sketches, master data, models)
* ``sinks``      report folders written as sorted tab-separated slices
* ``plans``      end-to-end jobs that read a table folder and return a result
* ``streaming``  Structured Streaming jobs over the live register feed
"""

__version__ = "0.1.0"
