"""DataFrame-to-DataFrame transformations, independent of storage paths.

A *panel* has one row per ticker and date. Every query plan here distinguishes two kinds of data:

* Data with one row per date (a ticker's history, a ledger, the calendar) is bounded by the calendar,
  at most 366 rows a year. It can be processed in a single task or broadcast.
* Data that spans tickers (a date, a sector, a portfolio, a study) is unbounded. It is always either
  reduced with partial aggregation or split across partitions before it is sorted.
"""
