"""Ready-made analyses of the survey tables.

Each public analysis is a function of ``(spark, base_dir)`` (or of a
``SurveyInputs``) returning a lazy DataFrame:

* ``final``    -- four groups over the enriched survey (sizes, incomes, cross-tables,
  summaries, bounds and outlier profiles).
* ``reports``  -- the enriched table and view, and the SQL reports over it.
* ``middle``   -- three groups, no lookups (pivots, predicate tables, trimming).
* ``early``    -- eight groups, no lookups (means, shares, top-k rankings).
* ``extended`` -- sketches, weighted estimates, cubes, long profiles, iterative trimming.
* ``estimates`` -- precision, inequality, nonresponse, adjusted gaps, small areas, labour force.
* ``release``  -- person records coarsened until they can be handed out.
* ``quality``  -- duplicate records, unmatched codes, duplicate lookup keys.
* ``loading``  -- delivered lines and code lists, quarantine, late deliveries.
"""
