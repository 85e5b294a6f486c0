"""carepath: hospital readmission analytics on Spark.

The package turns raw hospital feeds (patients, stays, diagnoses, drugs, labs,
diabetes encounter extracts, facility measures) into cleaned keyed tables,
per-patient stay histories with 30-day readmission labels, cohort rates,
pivots and profiles, and MLlib risk models and patient segments.

Every operator is a function from DataFrames to a DataFrame; nothing is pulled
whole to the driver.  Sub-packages:

* ``sources``   -- reading feeds and tables, timestamped snapshots, JSON pages
* ``functions`` -- column expressions (number parsing, bins, drug text rules)
* ``operators`` -- reusable DataFrame operators (imputation, history windows,
  exact quantiles, integrity checks, upserts, block-pair distance work)
* ``plans``     -- the jobs: cleaning, views, rate reports, loading, analysis
* ``ml``        -- splits, preprocessing, classifiers, metrics, clustering
* ``streaming`` -- Structured Streaming versions of the ingest and alert jobs
"""

__version__ = "0.1.0"
