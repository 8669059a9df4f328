"""The feature-interaction click model: per-task arithmetic, scoring and training.

The model has a first-order (linear) part, an explicit-interaction part that
builds each layer from outer products of the field embeddings with the
previous layer (Lian et al., KDD 2018), and a deep part over the flattened
embeddings.  The arithmetic runs in NumPy inside Spark tasks on Arrow
batches; Spark partitions the rows, and only weights travel to the driver.
"""
