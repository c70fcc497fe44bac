"""Jobs bound to the stored tables. Each public function takes ``(spark, data_dir)`` and
returns a DataFrame; SQL constants beside them state the same result for cross-checking."""
