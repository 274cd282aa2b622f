"""grantlake: a Spark-native pipeline for state-aid registry XML dumps.

It turns large, dirty XML deliveries of grants (``aiuti``), their components
(``componenti``) and financial instruments (``strumenti``) into year-partitioned
Parquet tables, answers SQL and analytic questions over them, rolls them up to
one row per grant and exports delimited text.  All heavy work runs as Spark
DataFrame plans; see ``README.md`` for the module map.
"""

__version__ = "0.1.0"
