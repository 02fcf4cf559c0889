"""termsync: keep OMOP vocabulary tables in sync with local code mappings, on Spark.

The library is organised as:

* ``termsync.sources``   reading tables with their declared schemas, loading delivered
  map files, publishing table snapshots and locating the shared work folder;
* ``termsync.functions`` column expressions (drug-code layouts, SQL ``LIKE`` prefixes,
  text normalisation);
* ``termsync.operators`` pure DataFrame-to-DataFrame operators (id assignment, the
  vocabulary, concept and relationship steps of the sync, drug-code matching, reports);
* ``termsync.plans``     jobs that read a folder of tables and run one operator or a
  whole sync, each callable as ``job(spark, tables_dir)``;
* ``termsync.streaming`` Structured Streaming versions of the record-mapping jobs.
"""

from termsync.config import SyncConfig

__all__ = ["SyncConfig"]
