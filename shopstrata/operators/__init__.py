"""Generic DataFrame operators, independent of the marketplace schema.

They return exact results and are designed for skewed data, where one key may hold a third of all rows.
"""
