"""Transformations from DataFrames to DataFrames or fitted models. They take no paths and write no outputs."""
