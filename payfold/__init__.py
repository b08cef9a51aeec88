"""payfold: payroll analytics on Spark DataFrames.

Load and clean worker, bonus and title records, enforce their key rules,
apply upload batches and change feeds, and produce payroll reports. See
``payfold.jobs`` for runnable entry points.
"""
