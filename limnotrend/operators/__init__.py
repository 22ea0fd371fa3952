"""DataFrame transformations with configurable column names.

Raw data can be arbitrarily skewed by site, so raw rows only go through partial aggregations and
salted joins. They are collected into arrays only after being reduced to one point per
time step, which bounds array size by the number of time steps.
"""
