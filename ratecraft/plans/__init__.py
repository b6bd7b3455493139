"""Motor pricing jobs and reports, built from the operators.

Each is a function of ``(spark, data_dir)`` that returns a DataFrame. Jobs that write output also take
``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. Reports expressible in
plain SQL have a SQL file of the same name alongside them, and the tests compare the two results.
"""
