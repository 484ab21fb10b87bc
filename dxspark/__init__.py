"""dxspark: a Spark-native engine for tabular binary classification.

Prepares labelled diagnostic records (label encoding, validation, min-max
scaling, exact stratified splits), trains a class-weighted ReLU/softmax
network across executors with early stopping, scores tables and streams,
and reports confusion counts, diagnostic rates and tuned decision
thresholds -- all as DataFrames.
"""

__version__ = "0.1.0"
