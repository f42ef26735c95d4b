"""Named jobs ``job(spark, base_dir) -> DataFrame`` over the tables in
``base_dir``, with expected-result SQL (DuckDB dialect, tables as views under
their names) for jobs whose result can be stated exactly."""
