"""sparkfold: training-data preparation, parameter-averaged training and evaluation on Spark.

Subpackages:

* ``functions`` - column expressions (text cleaning, tokens, seeded hashes, padding).
* ``sources``   - reading corpora, raw image files and stored tables; saving models.
* ``operators`` - DataFrame operators (vocabularies, encoding, batching, metrics, training).
* ``kernels``   - NumPy forward and backward passes used inside training and scoring tasks.
* ``plans``     - end-to-end jobs taking ``(spark, tables_dir)``.
* ``streaming`` - Structured Streaming jobs for live ingestion and monitoring.
"""

__version__ = "0.1.0"
