"""DataFrame transformations shared by the batch and streaming jobs.

Nearly all are lazy. The few that iterate or reuse an intermediate result trigger Spark jobs eagerly and
materialize their intermediate results in the shared scratch directory.
"""
