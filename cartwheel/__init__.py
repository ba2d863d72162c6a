"""cartwheel: retail purchase analytics on Spark.

Takes purchase lines as delivered by store systems, checks and cleans them, scores each
customer (lifetime value, engagement, loyalty, promotion sensitivity, churn risk, RFM
segment), builds a star schema for BI tools and audits a stored warehouse. Every stage is a
function from DataFrames to a DataFrame, so results do not depend on partitioning and the
whole job runs as Spark plans.

Sub-packages:
  functions  column expressions (text normalisation, flags, lookups, rounding, binning)
  operators  reusable distributed operators (ordering, quantiles, scaling, joins, checks)
  sources    readers and writers (landed tables, CSV files, catalog tables, JDBC)
  plans      the retail stages (cleaning, features, star schema, reports, loads)
  streaming  incremental loads over arriving deliveries
"""

__version__ = "0.1.0"
