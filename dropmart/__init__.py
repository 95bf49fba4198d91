"""dropmart: a PySpark library that turns dated file drops into a dimensional warehouse.

Feeds arrive as dated drops (``<feed>/<year>/<month>/<day>/``). The library detects each
file's format, charset and separator, lands the newest drop in a bronze layer, maintains
dimensions with stable surrogate keys and type 1 attributes, generates calendars, builds
daily and monthly fact tables, and answers ranking and trend questions over the star schema.

Everything is expressed with the DataFrame and Spark SQL APIs so that Catalyst can prune,
push down and plan the work; there are no Python UDFs on the hot path.
"""

__version__ = "0.1.0"
