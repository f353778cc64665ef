"""Jobs over the project's tables, one function per report or table.

Each function takes a SparkSession and the folder holding the tables
(``bars.parquet``, ``ticks.parquet``, ...) and returns the resulting DataFrame.
The heavy lifting lives in ``barwise.operators``; these functions pick the
inputs, the default parameters and the output columns.
"""
