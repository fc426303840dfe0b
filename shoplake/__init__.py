"""Retail sales warehouse on Spark.

The package turns raw, repeatedly loaded e-commerce source tables (sales lines,
customers, products and delivery regions) into a cleaned, checked star schema
and a set of business marts, and answers dashboard and metric questions over
them.  Every job is written with the DataFrame API so that Catalyst and the
adaptive executor choose the physical plan.

Layout:

* ``sources``   – declared schemas, source readers, bronze landing, publishing.
* ``functions`` – column expressions (cleaning, measures, calendar, classes).
* ``operators`` – reusable DataFrame transformations (latest copy per key,
  key conformance, calendar spine, checks, filter-set evaluation, ...).
* ``plans``     – the warehouse models, marts, dashboard and analysis queries,
  the checked build and the analyst-facing serving layer.
* ``streaming`` – incremental and streaming maintenance of silver sales and
  the daily mart.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
