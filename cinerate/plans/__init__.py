"""End-to-end jobs over a data folder of rating-service tables.

Every job function takes ``(spark, data_dir, ...)`` and returns a lazy
DataFrame; jobs with outputs also write them (as new versions, never
deleting earlier content) to folders passed in or derived from the shared
checkpoint folder.
"""
