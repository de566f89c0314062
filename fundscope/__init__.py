"""fundscope: approval analytics and feature engineering for funding applications on Spark.

Every operator is a DataFrame-in, DataFrame-out function that runs on the cluster.
Sub-packages:

* ``sources``   - declared schemas, readers, stages and sinks
* ``functions`` - pure ``Column`` expressions (text, dates, numbers)
* ``operators`` - rollups, rates, distributions, encoders, text features, statistics, folds
* ``plans``     - whole jobs over an input folder (features, models, reports, exports)
* ``streaming`` - Structured Streaming versions of the rollup, ingest and scoring jobs
"""

__version__ = "0.1.0"
