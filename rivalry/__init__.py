"""Ratings, rankings and matchup predictions from head-to-head results, on Spark.

The package turns a log of scored games into per-team statistics, ratings shrunk
toward zero for small samples, strength-of-schedule adjusted ratings and a full
ranking, and predicts the winner and margin of future matchups either from the
rating difference or from a one-feature ridge model.  Every step is a
``DataFrame -> DataFrame`` transformation built from Spark SQL expressions, so
Catalyst plans it and it runs unchanged from a laptop to a cluster.

Layout:

``functions``  column expressions (lenient numbers, white space, rounding, CSV fields)
``sources``    declared table schemas, readers and the CSV upload ingest
``operators``  team rows, statistics, ratings, schedule strength, ranking, model, prediction
``plans``      end-to-end jobs: runs, publishing, run requests, per-folder runs
``streaming``  incremental versions of the statistics, ratings and ingest jobs
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
