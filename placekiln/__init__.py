"""placekiln: compile raw OpenStreetMap exports into an analysis-ready places table on Spark.

The library turns newline-delimited GeoJSON feature exports (or node, way and relation tables),
OPL relation text and a tag-to-category rule table into a 39-column places table in the
Overture Places layout, and adds audits, comparisons and map queries on top. Every operator
takes and returns Spark DataFrames; nothing is collected to the driver.
"""

__version__ = "0.1.0"
