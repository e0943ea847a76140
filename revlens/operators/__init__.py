"""DataFrame -> DataFrame operators over loaded review data.

Modules: ``quality`` (deduplication, profiles), ``enrich`` (directory lookups),
``summaries`` (grouped measures, labels, rankings), ``running`` (cumulative measures),
``activity`` (series and per-pair totals), ``integrity`` (orphans, drift, copies),
``parsing`` (packed text columns), ``approx`` (sketches), ``similarity`` (near
duplicates), ``graph`` (friend graph) and ``classify`` (text classifier).
"""
