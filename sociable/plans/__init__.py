"""Queries and batch jobs: functions of a SparkSession and a data folder."""
