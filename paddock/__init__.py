"""paddock: motor-racing analytics on Apache Spark.

Loads the racing feeds (circuits, races, constructors, drivers, results,
qualifying, pit stops, lap times) into typed Parquet tables, builds the wide
race-results table, ranks drivers and teams per season, and offers lap, pit,
qualifying, career, data-quality, graph, model and streaming jobs over the
same data.  Every job is a Spark DataFrame plan; importing the package does
no work.
"""

__version__ = "0.1.0"
