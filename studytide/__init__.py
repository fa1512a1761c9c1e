"""Learner engagement analytics for multi-tenant e-learning platforms, on Apache Spark."""
