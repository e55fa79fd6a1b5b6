"""foldwise: Spark-native feature, validation and ensembling jobs for supervised learning.

The library turns raw tables into model-ready features, assigns reproducible folds,
cross-fits and blends ``pyspark.ml`` learners, profiles tables, and prepares and
scores image and segmentation-mask tables. Every operator is a DataFrame
transformation or a ``pyspark.ml`` stage, so the work is planned by Catalyst and
runs distributed.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
