"""Training, scoring and evaluation of binary classifiers on encoded features.

A table is first aggregated into a ``WeightedDataset`` of distinct rows and their counts. Spark ML
uses the counts as sample weights, which gives the same model as fitting on every row. The fitted
model is then converted to a column expression, so scoring is a plain projection.
"""
