"""ratewise: keyed daily time series analytics on Spark.

Exchange rates per currency code and epidemic counts per country arrive as
daily feed documents.  This package parses and loads them into month-partitioned
fact tables, keeps calendar and code/country dimensions, ranks series by daily
and weekly fluctuation, joins rates to active case counts, checks loads for
gaps and abnormal volume, and serves chart-ready series and ad hoc SQL.

Everything is a DataFrame transformation: operators take and return
DataFrames, jobs take a SparkSession plus paths, and nothing collects fact
data to the driver.
"""

__version__ = "0.1.0"
