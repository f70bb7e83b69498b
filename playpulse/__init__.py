"""playpulse: game and app telemetry analytics on Spark.

The package turns raw login, payment, concurrency and virtual-currency logs into
canonical tables, tracks first-seen accounts, devices and roles, and computes
active-user, revenue, retention, churn, playing-time and campaign metrics over
rolling and calendar windows.

Every operator is a function from DataFrames to a DataFrame built with the
DataFrame API, so Catalyst plans it, pushes filters into the Parquet scans and
prunes columns. Jobs that take a dataset folder load the tables themselves and
call the same operators.
"""

__version__ = "0.1.0"
