"""chronoframe: logged time-series signals as Spark DataFrames.

Select scalar, integer, string and vector signals by name pattern, entity key or
saved group; resample, pivot, align, fill and interpolate them at nanosecond
precision; tag measurements with the run, phase and state in force; and keep a
partitioned Parquet archive of runs. Every operator is a function from
DataFrames to DataFrames, so the work stays on the cluster from scan to sink.
"""

__version__ = "0.1.0"
