"""paddock: motor-racing timing analytics on Spark.

The library turns raw timing-feed tables (sessions, drivers, laps, positions,
tyre stints, pit stops, weather, results and standings) into curated tables,
championship standings, pace, pit-crew and tyre-strategy statistics and
time-bucketed weather.  Every step is a lazy Spark DataFrame transformation,
so one race and many seasons run through the same plan.

Layout:

* ``paddock.sources``   declared schemas, readers and sinks
* ``paddock.functions`` column expressions (keys, lookups, exact rounding)
* ``paddock.operators`` reusable table operators (dedupe, joins, stats, ranks)
* ``paddock.plans``     the racing analyses, ``DataFrame -> DataFrame``
* ``paddock.streaming`` continuous versions of cleaning, running order, weather
* ``paddock.jobs``      one ``(spark, data_dir)`` function per analysis
"""

__version__ = "0.1.0"
