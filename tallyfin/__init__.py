"""tallyfin: salmon harvest accounting, quota compliance and governed data entry on Spark.

The library turns harvest-model outputs (mortality, escapement) and inputs (fishery
parameters, stock inputs, override cells, returned data-entry files) into reporting-unit
summaries, exploitation rates, country caps, compliance tables and validated table
updates. Every operator is a DataFrame -> DataFrame function keyed by run or by
submission, so a single Spark job handles any number of runs, years and files.

Layout:
    sources/    table scans, submission and sheet parsing, sinks
    functions/  column expressions (row mortality, flag decoding, formatting, ...)
    operators/  accounting, overrides, policy, reports, lookups, checks, updates
    plans/      end-to-end jobs that compose operators and write outputs
    streaming/  Structured Streaming ingest of submissions and mortality
    jobs        one (spark, data_dir) entry point per named query
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
