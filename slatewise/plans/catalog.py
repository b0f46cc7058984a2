"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from slatewise.plans import (
    ads,
    baselines,
    candidates,
    click_models,
    comparison,
    encodings,
    evaluation,
    items,
    logs,
    ranker,
    rating_models,
    ratings,
    serving,
    sessions,
    slot_models,
    splits,
    streams,
    training_tables,
)

JOB_MODULES = (
    logs,
    items,
    sessions,
    candidates,
    encodings,
    splits,
    training_tables,
    baselines,
    ranker,
    serving,
    click_models,
    slot_models,
    comparison,
    evaluation,
    ratings,
    rating_models,
    ads,
    streams,
)

COMMANDS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in JOB_MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}

# Commands that only require a data folder. The others also require an output folder to save or load a model.
JOBS = {
    name: job
    for name, job in COMMANDS.items()
    if all(
        param.default is not param.empty
        for param in list(inspect.signature(job).parameters.values())[2:]
    )
}
