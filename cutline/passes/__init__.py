"""Training internals: read and cache the samples once, then aggregate over them each round.

``descent`` implements the update rule. It gets the ``totals`` for a set of ``candidates`` from a
``cache`` in one Spark job: a SQL aggregate over ``columns`` for a single low-dimensional model, or
matrix products over ``blocks`` for multiple models or high-dimensional vectors.
"""
