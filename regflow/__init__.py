"""regflow: company-registry enrichment as Spark jobs.

A dated worklist names the company keys to look up; both registries' answers are landed, read by
fixed schemas, merged into date-partitioned company snapshots, and analysed. See ``regflow.jobs``
for ready-to-run jobs and the subpackages for the building blocks:

* ``sources``: worklist, landing table, fetch stage, registry parsing, snapshot store;
* ``functions``: column expressions shared by the jobs;
* ``operators``: activity, merge and analysis operators on DataFrames;
* ``plans``: the snapshot, the daily job and backfill, the current-state table;
* ``streaming``: results kept current over answers arriving as a stream.
"""
