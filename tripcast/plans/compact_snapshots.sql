-- One stored weather row per id.
SELECT DISTINCT * FROM weather_snapshots
