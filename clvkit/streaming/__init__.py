"""Structured Streaming versions of the incremental jobs.

Every stream keeps its progress in a checkpoint folder, so a stopped job
resumes where it left off.  Outputs are written so that a replayed micro-batch
cannot change the result:

* cleaned and quarantined lines go to one file sink (exactly-once commit log),
  partitioned by outcome;
* the cleaning audit is a stateful global aggregate, of which each batch writes
  a version that carries the batch's number;
* customer features, current scores and latest extracts are merged into tables
  that are split by a hash of the customer.  A batch rewrites the parts that
  hold its customers, as a version that carries its number;
* revenue per hour is merged the same way.  Whether a line is on time depends on
  the line alone, so an hour is final once its time for late lines has passed,
  and late lines go to a file sink of their own.
"""
