"""demandkit: ride-hailing demand and supply analytics on Spark.

The package loads raw order, district, point-of-interest, traffic and weather
tables, validates and slots them into ten-minute windows, joins them into
feature tables and measures and forecasts demand, supply and the gap between
them.  It also carries the statistics, text and machine-learning jobs used
around that work.  Every public function takes and returns Spark DataFrames;
nothing is collected to the driver except fitted models and small summaries.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
