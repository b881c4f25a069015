"""tidepool: an event, transaction and user lakehouse on Spark.

Raw Parquet landing files are loaded into typed raw tables (batch or stream),
cleaned incrementally into keyed staging tables, and rolled up into reporting
marts (daily revenue, user dimension) plus analytics, load-monitoring and
data-quality queries.  Every job is a DataFrame plan; Spark does the work.
"""

from tidepool.session import configure, work_root

__all__ = ["configure", "work_root"]
