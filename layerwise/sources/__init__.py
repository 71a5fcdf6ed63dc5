"""Sources and sinks: source folders, the landing area, versioned tables,
CSV, GeoJSON and delimited files."""
