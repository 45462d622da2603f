"""Spark-native exploratory analysis of labour-survey microdata.

The package turns the usual questions asked of a survey file (how large is
each group, what do they earn, who are the unusually high earners, where do
they live) into lazy DataFrame plans that Spark's optimizer can push down,
prune and parallelise.  Layout:

* ``sources``    -- reading person tables, lookups and raw delivered text.
* ``functions``  -- column expressions shared by operators (rounding, labels,
  strict text-to-number parsing).
* ``operators``  -- schema-agnostic DataFrame transformations: cohorts and
  enrichment, statistics, frequencies and shares, cross-tables, outliers,
  record quality checks, upserts and models.
* ``plans``      -- ready-made analyses over the survey tables, each a
  function of ``(spark, base_dir)``.
* ``streaming``  -- Structured Streaming ingestion of delivery files.
"""

__all__ = ["schema"]
