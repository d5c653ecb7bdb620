"""shopstream: activity and order analytics for a shop app, on Spark.

The package turns three raw feeds into analytics tables:

* app logs as they land from the logger nodes (``log_payloads``),
* the shop database's change log (``change_entries``),
* small reference tables (``provinces``) and the state an earlier run left
  (``seen_devices``, ``active_device_days``).

Everything is expressed with the DataFrame API so that Catalyst plans it:
``sources`` read and de-duplicate the feeds, ``functions`` hold column
expressions, ``operators`` are ``DataFrame -> DataFrame`` steps, ``sinks``
write tables idempotently, ``plans`` assemble the batch jobs and reports and
``streaming`` holds the Structured Streaming jobs.
"""

__version__ = "0.1.0"
