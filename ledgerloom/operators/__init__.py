"""Generic warehouse operators over DataFrames, independent of any source system."""
