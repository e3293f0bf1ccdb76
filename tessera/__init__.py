"""tessera: typical-period reduction of hourly series and selection rewriting of planning tables, on Spark.

The library has two halves.

* Reduce: clean delivered hourly readings, normalise them, cut them into daily periods, cluster the periods of
  every dataset (Ward by default), add extreme days, weight and rescale the chosen days, and score the
  reconstruction.  Every dataset is an independent problem and all of them run in one Spark job.
* Apply: take a stored selection of representative days and rewrite the time-sliced tables of many planning
  databases (three schema dialects) to use only those days: filter seasonal rows, rebuild the time tables and
  reweight demand distributions.

Operators are functions from DataFrames to DataFrames (``tessera.operators``); readers live in
``tessera.sources``; column-expression helpers in ``tessera.functions``; whole jobs that read tables from a
folder in ``tessera.plans``; Structured Streaming jobs in ``tessera.streaming``.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
