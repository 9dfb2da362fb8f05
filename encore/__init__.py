"""encore: listening analytics, song recommendation and listing-price jobs on Apache Spark.

The package is organised by role:

- ``sources``   read the raw tables with fixed schemas and write result tables;
- ``functions`` column helpers (Unicode trimming, hash-based splits, ranking);
- ``operators`` DataFrame -> DataFrame building blocks (cleaning, profiles,
  top lists, pruning, similarity, factor models, rating predictors, groups,
  tabular features and models);
- ``plans``     named jobs over a data folder, composing operators;
- ``streaming`` the incremental play-count ingest.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
