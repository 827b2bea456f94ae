"""staylens: Spark-native analytics for large tables of priced, geolocated rental listings.

Sub-packages:

* ``functions``  column expressions (parsing prices, dates, bathrooms; projections)
* ``sources``    table readers with declared schemas, CSV import and export
* ``operators``  reusable DataFrame operators and fitted stages (cleaning, categories,
                 quantiles, descriptive statistics, text, spatial, sampling, current state)
* ``models``     price-model presets, training, cross-validation, scoring and explanation
* ``plans``      the named analytical queries, each a function of (spark, folder)
* ``streaming``  Structured Streaming versions of the state, aggregate and scoring jobs
* ``jobs``       command-line entry points (preprocess, train, evaluate)
"""

__version__ = "0.1.0"
