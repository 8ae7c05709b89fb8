"""Customer-retention analytics on Spark.

Loads raw marketplace exports (orders, customers, items, payments, reviews, products,
sellers, geolocation, category names), checks them, and computes churn, revenue,
cohort-retention and RFM analyses, per-person model features, MLlib churn models and
written-back risk scores, all as DataFrame jobs that scale with the data.

Sub-packages:

* ``sources``   - declared schemas, table reading, the validated loader, storage layouts
* ``functions`` - column expressions shared by the analyses (rates, months, labels)
* ``operators`` - reusable distributed operators (exact ranks and tiles, data checks)
* ``plans``     - the analyses and the model pipeline, one module per subject
* ``streaming`` - incremental versions of ingest, revenue, labels and retention
"""

__version__ = "0.1.0"
