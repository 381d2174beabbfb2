"""Loading, cleaning, crawling and analytics jobs for Apache Spark.

``functions`` contains column expressions, ``operators`` domain-agnostic DataFrame transformations, ``sources``
readers and sinks, ``plans`` the batch jobs and queries for each domain, and ``streaming`` their incremental
counterparts.
"""

from tallyhouse.session import build_session

__all__ = ["build_session"]
