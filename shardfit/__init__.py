"""shardfit: train and apply linear and ReLU/softmax models on Spark tables.

Data preparation, sharding, batching, training, scoring, evaluation and the
bookkeeping around training runs are expressed as Spark DataFrame jobs.
Models and training histories are ordinary DataFrames and Parquet tables.
"""

__version__ = "0.1.0"
