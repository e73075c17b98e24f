"""``pyspark.ml`` integration: use its stages in model comparison and tuning, and wrap our results as its models.

A stage is a ``Transformer``, an ``Estimator``, a ``Pipeline`` or a list of them. Stages need not set their input and
output columns: they are chained in order, starting from the assembled feature vector.
"""
