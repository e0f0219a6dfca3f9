"""vendra: e-commerce warehouse jobs written as Spark DataFrame functions.

The package loads raw shop tables, keeps type-2 history of users and products,
builds a star schema (order and sales facts, user, product and date
dimensions), daily KPIs, funnels, cohorts and reports, and runs data-quality
checks. Every job is a function of DataFrames; I/O stays at the edges.
"""

__version__ = "0.1.0"
