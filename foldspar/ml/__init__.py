"""Preprocessing, learners, k-fold ensembles, stacking and hyperparameter search.

All components are `pyspark.ml` estimators and models, so they interoperate with MLlib's own.
"""
