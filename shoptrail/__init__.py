"""Shop clickstream reports and ad-click fraud control on Apache Spark."""

__version__ = "0.1.0"
