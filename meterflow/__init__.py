"""meterflow: incremental ingest of water-withdrawal meter readings on Spark.

The library reads landed catalog responses, spreadsheet rows and JSON API
responses, validates and cleans them, matches readings to metering points,
keeps what is newer than each point's cursor, resamples every series into UTC
buckets and builds one JSON envelope per successful run, with rejects and
failures kept as tables.  Every step is a lazy DataFrame transformation.
"""

__all__ = ["jobs"]
