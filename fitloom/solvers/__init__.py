"""Small-scale dense linear algebra for computing model coefficients from aggregated sums.

Arrays are batched by group along the first axis, so a task solves thousands of models in one call.
"""
