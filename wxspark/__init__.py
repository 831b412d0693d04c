"""wxspark: weather-station report analytics on Spark.

Loads METAR-style airport weather reports into typed, de-duplicated,
partitioned tables and answers questions over all stations at once:
monthly and quarterly statistics, month-by-year matrices, seasonal
decomposition, nearest-station lookups, hourly map snapshots and climate
clustering of stations. Every operator takes and returns DataFrames;
importing the package starts no Spark session.
"""

__version__ = "0.1.0"
