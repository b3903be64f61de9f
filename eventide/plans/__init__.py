"""Ready-made jobs over the event tables, each a function ``(spark, base_dir) -> DataFrame``.

``shop_reports`` (traffic, marketing, ads), ``running_jobs`` (rolling per-sensor state),
``window_jobs`` (group windows, OVER frames, time columns), ``lateness_jobs`` (watermarks and late
rows), ``sensor_jobs`` (per-reading transforms, alerts, timers, user functions, control modes),
``monitoring_jobs`` (failed logins, orders and payments), ``pattern_jobs`` (event patterns),
``feed_jobs`` (raw text feeds), ``io_jobs`` (what each sink receives, partitioning) and
``stream_jobs`` (streaming word counts).
"""
