"""marketlens: Spark jobs for classified-ad marketplace analytics.

Captured listing pages and decoded advert feeds become clean daily
snapshots, a fact table, aggregate marts, dashboard result sets and data
checks, all as DataFrame plans.
"""

__version__ = "0.1.0"
