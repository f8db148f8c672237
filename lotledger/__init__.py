"""Spark ETL and analytics jobs for building permits, home prices and card payments."""
