"""Jobs: each function takes (spark, tables_dir) and returns the job's result.

``tables_dir`` is a folder holding the landed feed and the capture tables as
Parquet (``change_feed``, ``order_snapshot``, ``capture_subscriptions``,
``saved_positions``, ``image_columns``).
"""
