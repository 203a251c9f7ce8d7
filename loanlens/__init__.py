"""loanlens: loan-portfolio analytics on Spark.

Layout: ``sources`` (table readers, CSV-extract parsing, committed stored
tables), ``functions`` (column expressions: rounding, text tidying, bands,
lending policy, distribution tails), ``operators`` (DataFrame operators:
cleaning, exact quantiles, ranks, sampling, evaluators, SMOTE, models),
``plans`` (the jobs, each ``(spark, base_folder) -> DataFrame``) and
``streaming`` (Structured Streaming jobs).
"""
