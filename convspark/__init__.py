"""Spark-native feature, audit, training and scoring jobs for conversion prediction.

Samples are wide tables with one row per (user, item, time): categorical ids,
multi-hot lists, dense float lists and per-domain behaviour histories stored as
parallel lists. The package turns them into model input, audits them, splits
them by time, fits and applies a classifier and evaluates its predictions, all
as DataFrame plans that Spark distributes.

Layout:
    functions/   Column -> Column building blocks (ids, sequences, time, scores, vectors)
    sources/     reading samples in source order, block ids, sinks
    operators/   DataFrame -> DataFrame operators (features, splits, audits, ...)
    plans/       named jobs: (spark, data_dir) -> DataFrame, with reference SQL
    streaming/   Structured Streaming jobs over arriving scoring requests
"""

__version__ = "0.1.0"
