"""Jobs: each public function of the form ``name(spark, raw_root, ...)`` reads
the raw feeds below ``raw_root`` and returns its result as a DataFrame."""
