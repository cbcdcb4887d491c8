"""Multi-touch marketing attribution on Spark.

From web sessions, conversions and per-session media cost the library builds
each conversion's customer journey, splits the conversion's credit over the
journey's sessions (with a built-in initializer-holder-closer rule, or with the
answers of an external scoring service), checks the weights, and reports cost,
credited orders, credited revenue, cost per order and return on ad spend per
channel and day.

Every step is a plain ``DataFrame -> DataFrame`` function, so the whole job is
one lazy Spark plan between the reads and the writes.

Sub-packages:

* ``sources``   typed reads of the raw tables, versioned stored tables, CSV export
* ``functions`` column expressions: time parsing, text stripping, ratios
* ``operators`` journeys, packing, scoring, response parsing, reports, checks
* ``plans``     whole runs (full, ranged, from recorded responses) and summaries
* ``streaming`` stream and increment maintenance of journeys, reports and scores
* ``jobs``      ready-made jobs taking ``(spark, source_dir)``
"""

__version__ = "0.1.0"
