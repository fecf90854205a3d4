"""strideflow: motion-sensor activity recognition on Spark.

Batch and streaming jobs that decode accelerometer and wide activity messages,
profile and validate labelled training tables, assemble feature vectors, train
and evaluate random-forest classifiers, save and reload the fitted pipelines,
and score tables and live streams with the same code.

Layout:
    sources/    readers for tables, CSV exports, topics (Kafka or their exports)
    functions/  column expressions: JSON decoding, hashing, names, float routes
    operators/  DataFrame -> DataFrame building blocks (quality, split, model, ...)
    plans/      end-to-end jobs, each a function of (spark, data_dir)
    streaming/  streaming runners: checkpointed sinks, rejected outputs
"""

__version__ = "0.1.0"
