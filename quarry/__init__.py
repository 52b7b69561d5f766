"""quarry: turn messy epidemic and music-chart tables into checked, analysis-ready tables with Spark.

The package is a library of ``DataFrame -> DataFrame`` operators (cleaning, validation, time-series
features, record linkage, warehouse loading) and two end-to-end jobs composed from them.

Layout:
    functions/  column expressions (date parsing, text normalisation, rates, rounding)
    operators/  whole-table operators built from Spark joins, aggregates and windows
    sources/    readers, writers and landed-file handling
    plans/      the epidemic and music jobs composed from operators
    streaming/  restartable Structured Streaming jobs
    jobs/       one function per job taking (spark, table_folder) and returning a DataFrame
"""

__version__ = "0.1.0"
