"""sparkwright: data preparation, feature, modelling and evaluation jobs on Spark.

The library takes raw competition-style tables to scored predictions.  Every
operator is a DataFrame transformation or a Spark ML stage, so the work runs on
the executors and the driver only ever holds model-sized state.

Layout
------
- ``sources``   readers and writers (CSV with null tokens, whitespace tables,
                XML records, PNG images, WAV audio, checkpointed tables)
- ``functions`` column-level helpers (keyed random draws, dates, text, maths)
- ``operators`` DataFrame operators (profiling, joins, imputation, encoding,
                sampling, windows, text corpora, images, audio, models, metrics)
- ``plans``     end-to-end jobs that read the tables and return one DataFrame
- ``streaming`` Structured Streaming forms of row-local jobs
"""

__version__ = "0.1.0"
