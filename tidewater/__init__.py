"""tidewater: batch and streaming jobs for island-tourism bookings on Apache Spark.

The package loads reservation, activity and review files into stored tables
without repeating rows, joins them with three lookup tables into one 21-column
wide table, masks guest phone numbers, checks data quality, writes exports and
backups, and answers the dashboard's reports (payment share, monthly cost,
activity ratings, guest preferences and headline totals).

Every operator takes and returns DataFrames built from native Spark
expressions, so Catalyst can prune columns, push filters into scans and pick
join strategies; the same code runs on a laptop or a cluster.
"""

__all__ = ["schemas"]
