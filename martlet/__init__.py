"""Product and marketing analytics marts on PySpark.

The package turns app event exports, replicated shop orders, user profiles,
promoter sign-up forms, install-attribution feeds and the catalogue into
reporting tables: push-notification attribution, first-touch acquisition
source, weekly new-device funnels, daily RFM segment history and a SKU-level
sales fact table.

Layout:

* ``martlet.functions``  column expressions (calendar, event parameters, JSON)
* ``martlet.sources``    table readers, loaders with quarantine, partitioned sinks
* ``martlet.operators``  DataFrame -> DataFrame building blocks of the jobs
* ``martlet.plans``      end-to-end jobs and reports over a folder of tables
* ``martlet.streaming``  incremental versions of the jobs on Structured Streaming
"""

__version__ = "0.1.0"
