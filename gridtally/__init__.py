"""gridtally: half-hourly energy analytics for a fleet of solar households on Spark.

The library turns raw inverter counters and smart-meter feeds into checked
half-hourly quantities, prices them against effective-dated tariffs, runs
what-if batteries through the same flows and reconciles monthly totals with
supplier statements. Every job is a composition of DataFrame operators, so
Catalyst plans the whole chain and the work spreads over the cluster by site
and day.
"""

__version__ = "0.1.0"
