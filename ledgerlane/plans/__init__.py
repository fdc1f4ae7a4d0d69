"""Named jobs.  Each query-style job takes ``(spark, root)``, where ``root`` is a
folder holding the input tables as ``{root}/{table}.parquet``, and returns a
lazy DataFrame.  Whole runs that write files take their paths and the run
time as parameters; nothing reads the clock.
"""

from datetime import datetime

# The run time used when a job is called without one (a fixed, documented
# instant, so that repeated runs of a query give the same answer).
DEFAULT_RUN_TS = datetime(2024, 3, 5, 7, 59, 0)
