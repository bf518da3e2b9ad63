"""Operators for preparing language-model training data with Spark.

Nothing outside this package imports it; it may import the library's general
helpers. Words are maximal runs of anything but ASCII white space throughout.
"""
