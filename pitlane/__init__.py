"""pitlane: batch and streaming analytics for motor-racing timing and results data on Spark.

Raw CSV, JSON or Parquet deliveries are standardised into processed Parquet tables, joined
into a wide results table and ranked into season standings. Around that core sit season,
lap, pit-stop, qualifying, data-quality, rating and streaming jobs. Every job is a
declarative DataFrame plan, so Catalyst prunes, pushes down and picks join strategies.

Layout:

- ``pitlane.sources``: declared raw schemas, typed readers and Parquet writers.
- ``pitlane.functions``: column expressions (names, timestamps, lap-time parsing).
- ``pitlane.operators``: reusable DataFrame operators (shaping, joins, ranking, graphs).
- ``pitlane.plans``: the racing jobs built from those operators.
- ``pitlane.streaming``: Structured Streaming versions of the live lap and pit jobs.
- ``pitlane.blocks``: each building block applied on its own to the raw tables.
- ``pitlane.jobs``: one function per job taking ``(spark, raw_dir)``.
"""

__version__ = "0.1.0"
