"""The retail-bank warehouse: jobs over the CRM and core-banking feeds.

Each public job takes ``(spark, base_dir)`` (the folder holding the landed
feeds as ``<table>.parquet``) and returns a DataFrame; building blocks take
DataFrames so they can be reused and tested on hand-made rows.
"""
