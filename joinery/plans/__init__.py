"""Jobs: loading, publishing and the ready-made ``(spark, path)`` entry points."""
