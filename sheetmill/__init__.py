"""Turn fetched report pages and their workbooks into tidy, period-keyed tables with Spark."""

__version__ = "0.1.0"
