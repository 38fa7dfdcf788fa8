"""ledgercast: daily retail sales forecasting as Spark jobs.

The package turns the raw daily tables of a store chain (sales, till
transactions, crude oil prices, holidays and store attributes) into an
enriched fact table, power-transforms it, builds one daily series per
product family and per store, fits a seasonal moving-average regression to
every series in parallel, and stacks the series predictions with
gradient-boosted trees.  New half-month periods are scored and the models
retrained as each period's files land, in batch or from a stream.

Layout:
  sources/    table schemas, readers and writers of stage tables and logs
  functions/  column expressions (periods, power transform, keys, calendar)
  operators/  DataFrame -> DataFrame building blocks
  plans/      composite jobs and the named queries over a data folder
  streaming/  Structured Streaming jobs over the landing events
"""

__version__ = "0.1.0"
