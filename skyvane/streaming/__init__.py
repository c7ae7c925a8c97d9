"""Structured Streaming versions of the jobs, restartable from a checkpoint.

Every stream follows one pattern:

* the source table is read with ``readStream`` and its declared schema;
* re-delivered request ids are dropped by a stateful ``dropDuplicates``
  (exact, with no watermark, so arbitrarily late copies are still caught
  and late rows are still answered);
* each micro-batch is processed by the batch job in ``foreachBatch`` and
  written to its own ``batch_id=<n>`` folder with overwrite, so replaying a
  batch after a failure rewrites the same folder instead of adding rows;
* progress lives in the checkpoint folder, so a restart resumes where the
  last committed batch ended.
"""
