"""Data quality checks that report issues in the data and how cleaning handled them."""
