"""Place-based incident analytics on Spark.

Turns dispatch-call and crime-report exports into ranked location hotspots,
cycle scores, data-quality findings, cycle panels, linkage tables and spatial
statistics.  Every job is a lazy DataFrame plan over tables in a data folder.
"""
