"""Contact-center analytics on Spark.

Reports and upkeep jobs over a contact center's raw logs: call legs, routing
records, agent events and states, interval counters, the outbound dialer log
and voice-menu traces.  Every job is a lazy DataFrame plan; nothing is
collected to the driver.

Layout:

* ``callgrid.sources``   - declared table schemas, de-duplicating reads,
  ingest jobs and the two maintained tables (voice-menu labels, loaded records).
* ``callgrid.functions`` - site rules and column expressions.
* ``callgrid.operators`` - DataFrame -> DataFrame building blocks.
* ``callgrid.plans``     - the reports, each a function of (spark, data_dir).
* ``callgrid.streaming`` - Structured Streaming twins of the live reports.
"""

__version__ = "0.1.0"
