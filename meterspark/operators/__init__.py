"""DataFrame-to-DataFrame transformations.

Missing values must be null, never NaN, as in the tables returned by :mod:`meterspark.sources.inputs`.
Operators write only scratch tables, and any such write runs eagerly when the operator is called.
"""
