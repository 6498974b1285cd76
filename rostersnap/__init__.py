"""rostersnap: publish dated CSV snapshots of an exclusion roster as clean Spark tables.

The package turns dated snapshot files (such as a regulator's list of excluded
individuals and entities) into analytical tables. Every step is a DataFrame
function built from Spark's own operators, so Catalyst plans the work and the
same code runs on a laptop or on a cluster:

* ``sources``    listing a landing folder, reading and writing snapshot CSVs,
                 the authority lookup, and the published tables;
* ``functions``  column expressions (compact dates, name rules, join keys);
* ``operators``  reusable DataFrame steps (header cleaning, date coercion,
                 lookup enrichment, snapshot diffs, histories, reports);
* ``plans``      end-to-end jobs, one per published dataset or report;
* ``streaming``  a Structured Streaming job that keeps the published table on
                 the newest snapshot while files arrive.
"""

__version__ = "0.1.0"
