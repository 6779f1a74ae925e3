"""ledgerframe: retail-banking analytics as composable Spark DataFrame jobs.

The library covers these families of work over transaction logs, customer and
account masters, and address occupancy:

* trailing-window statistics per account and report day, with the side
  reports that go with them (``ledgerframe.operators.trailing`` and
  ``ledgerframe.operators.reports``);
* nested customer documents and account audits
  (``ledgerframe.operators.documents``);
* overlap groups of people who lived at one address at the same time
  (``ledgerframe.operators.occupancy``);
* ingest of received files, conform and quarantine, and data-quality audits
  (``ledgerframe.sources`` and ``ledgerframe.operators.quality``);
* Structured Streaming and incremental forms of the log jobs
  (``ledgerframe.streaming``).

Ready-made jobs of (spark, data_dir) live in ``ledgerframe.plans`` and can be
run from the command line with ``python -m ledgerframe.cli``.

Every operator takes and returns DataFrames and is expressed with built-in
Spark SQL functions, so Catalyst prunes columns, pushes filters into the scan
and plans partial aggregation before each shuffle.
"""

__version__ = "0.1.0"
