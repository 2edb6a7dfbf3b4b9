"""Looks up a query function of the library by its name."""

from civicgrid.plans import monthly_risk, score_layers, sensors, static_risk
from civicgrid.streaming import incremental

MODULES = (sensors, monthly_risk, static_risk, score_layers, incremental)


def query(name):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)
