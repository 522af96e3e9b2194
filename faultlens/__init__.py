"""faultlens: Spark jobs for telecom fault-ticket analytics.

Parse and cleanse ticket exports, count fault sites and repeat faults, and
publish regional statistics, rankings, risk tiers, customer portraits and
monthly trends. Every operator is a ``DataFrame -> DataFrame`` function; jobs in
``faultlens.plans`` read a folder of tables and compose them.
"""

__version__ = "0.1.0"
