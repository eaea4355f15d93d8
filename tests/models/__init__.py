"""Brute-force reference implementations of the plans, in pure Python that shares no code with the library.

Each function named after a plan takes the input tables as lists of rows and yields that plan's output rows as tuples.
"""

from tests.models import archives, progress, tables, upkeep


def get_reference_model(plan_name):
    return next(
        vars(module)[plan_name]
        for module in (archives, tables, upkeep, progress)
        if plan_name in vars(module)
    )
