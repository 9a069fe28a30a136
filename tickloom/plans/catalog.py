"""Registry of plans, keyed by function name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickloom.plans import (
    activity,
    backtests,
    charts,
    feed,
    learning,
    live,
    marts,
    risk,
    serving,
    upkeep,
    warehouse,
)

Plan = Callable[[SparkSession, str], DataFrame]

PLANS: dict[str, Plan] = {
    name: member
    for module in (
        feed,
        marts,
        serving,
        live,
        upkeep,
        warehouse,
        charts,
        activity,
        backtests,
        risk,
        learning,
    )
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
