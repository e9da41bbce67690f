"""End-to-end jobs: feed loading, table maintenance and the report jobs that take
``(spark, tables_dir)``."""
