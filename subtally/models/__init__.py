"""Predictive models. Spark builds features over the full dataset, and MLlib fits most models.

Forecasts use point-in-time data as of their cut-off: status columns are never read, and dates after
the cut-off are treated as unknown. Later outcomes are used only to evaluate forecast error.
"""
