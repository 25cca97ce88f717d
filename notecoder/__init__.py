"""notecoder: clinical-note diagnosis coding as composable Spark DataFrame jobs.

The package joins notes, diagnosis assignments and a code dictionary into
labelled datasets, cleans and sections note text, encodes multi-label
targets, trains and applies per-code classifiers with MLlib and reports
per-code and overall quality.  Every operator is a DataFrame-to-DataFrame
function so that Catalyst plans the whole job.

Sub-packages:

* ``sources``   -- readers and writers (Parquet tables, CSV, JSON manifests).
* ``functions`` -- column expressions (text cleaning, keys, label encoding).
* ``operators`` -- DataFrame operators (cohort, splits, metrics, features, models).
* ``plans``     -- named end-to-end jobs that read a folder of source tables.
* ``streaming`` -- Structured Streaming versions of the ingest and scoring jobs.
"""

__version__ = "0.1.0"
