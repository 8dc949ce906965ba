"""bidlens: ad-exchange log analytics and audience profiling on Spark.

The package is a set of functions from DataFrames to DataFrames:

* ``bidlens.functions``  - column expressions (blank tests, device keys, geohash, strict casts)
* ``bidlens.sources``    - readers for the raw inputs (typed log, raw lines, dictionary, replies)
* ``bidlens.operators``  - funnels, tags, profiles, identity graph, geo enrichment, sketches
* ``bidlens.sinks``      - report tables, text exports, JDBC and the upserting profile store
* ``bidlens.plans``      - whole jobs: ``job(spark, data_dir)`` -> DataFrame
* ``bidlens.streaming``  - incremental versions of the funnel and profile jobs
"""

__version__ = "0.1.0"
