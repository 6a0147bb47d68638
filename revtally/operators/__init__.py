"""Transformations from DataFrames to DataFrames, and the updates of stored tables.

Any one customer, key or month may hold a large share of the rows. Operators therefore aggregate
before they shuffle, and open a window on a customer only after reducing them to one row per day
or month. Windows without a partition run only over such calendar-sized series.

Most operators only build a plan. Those that iterate, sample or check a size run jobs when called.
"""
