"""fedframe: federated-style model training and merging on Spark DataFrames.

Every site ("client") of a table trains its own model in one distributed
plan, and the models are merged by aggregation: averaging for linear,
kernel and k-means models, pooling for forests and boosted stumps.
"""

__version__ = "0.1.0"
