"""tabwise: preparing, modelling and monitoring tabular data on Spark.

The library is organised by what a data team does with a tabular HR
extract and the experiment runs trained on it:

* ``tabwise.sources``   reading tables, raw CSV extracts, the run store and model artifacts
* ``tabwise.operators`` DataFrame operators: quality checks, imputation, encoding,
  outliers, sampling, evaluation, run comparison, drift statistics, models, sketches
* ``tabwise.plans``     end-to-end jobs over a folder of tables, one function per job
* ``tabwise.streaming`` the same jobs kept current from a stream, with checkpoints
* ``tabwise.functions`` shared column expressions and distributed helpers
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
