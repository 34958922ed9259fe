"""Binary classification of transit crime observations on Spark.

Reads labelled CSV or Parquet tables, validates and deduplicates them, assembles and
scales features, trains logistic regression, linear SVM, random forest and kernel SVM
models, tunes them by cross-validated grid search, and reports predictions and metrics
(ROC and PR areas, residuals, zero-one loss) as DataFrames.
"""

__version__ = "0.1.0"
