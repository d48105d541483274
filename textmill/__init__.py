"""textmill: TF-IDF, free-text profiles and temperature-log jobs on Spark.

Start with :mod:`textmill.catalog` for ready-made jobs over tables, or use
the operators in :mod:`textmill.operators` on your own DataFrames.
"""
