"""Business reports on the star schema.

Each report takes a SparkSession and a data directory (a lakehouse root or a raw Parquet extract) and
returns a DataFrame. All order statuses are included unless stated otherwise, null grouping keys form
their own group, and monetary amounts are summed exactly in cents.
"""
