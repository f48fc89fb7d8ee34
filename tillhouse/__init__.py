"""Tillhouse: a retail analytics warehouse on Apache Spark.

Raw retail tables are ingested into a bronze layer, cleaned into silver, and modelled as a star schema with
marts in gold. The data is validated by quality checks and served to dashboards and restricted ad-hoc SQL.
"""

__version__ = "0.1.0"
