"""Predefined jobs and reports. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a directory of raw tables. Plans that write tables also take ``warehouse_root``,
which defaults to a new directory under ``spark.checkpoint.dir``.

Plans that can be expressed in SQL have an equivalent query in ``sql/<plan>.sql``, and the tests
compare the two results.
"""
