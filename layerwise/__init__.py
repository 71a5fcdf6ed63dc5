"""layerwise: a layered warehouse built as Spark DataFrame jobs.

Landed files are refined through four layers (raw, staged, conformed, marts):
taxi trips into KPI marts, administrative boundaries, map features, raster
pixels and weather responses into a geospatial star schema, plus reshaping
utilities and data-quality checks. Every job is a function from DataFrames
(or table folders) to a DataFrame, so Catalyst plans a whole chain at once.
"""

__version__ = "0.1.0"
