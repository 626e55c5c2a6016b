"""Job and report entry points. Each takes a Spark session and the directory containing the input tables.

Jobs that write output take an ``output_dir``. Pass the same directory on every run to keep its tables up to date; if
it is omitted, the job starts from scratch in a new directory under ``spark.checkpoint.dir``. Dates are always passed as
arguments, never read from the system clock.

The ``_sql`` modules are DuckDB SQL reference implementations, which the tests compare against the Spark results.
"""

from datetime import date

# Default dates: the last day with stored data, and the day whose feed responses have arrived since then.
REPORT_DAY = date(2025, 9, 23)
REFRESH_DAY = date(2025, 9, 24)
