"""Point-of-sale KPI library on Spark.

Turns raw restaurant point-of-sale tables (sale lines, ticket headers and lines, dishes,
recipes, ingredients, stock counts, customers) into decision tables: margin per dish with
price suggestions, average ticket per day and channel with classes and advice, monthly
ingredient rotation through the bill of materials, a wide line-level dataset, and the models
and report tables built on them. Every query is a DataFrame plan; the only driver-side state is
the small model state of a fitted tree, linear model or clustering.
"""

__version__ = "0.1.0"
