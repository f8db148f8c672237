"""Batch jobs.

A job is a function of ``(spark, data_dir)`` that returns a DataFrame. Jobs that write also take
``output_dir``, which defaults to a new folder under ``spark.checkpoint.dir``.
"""

import inspect
from collections.abc import Callable
from typing import TypeVar

Job = TypeVar("Job", bound=Callable)


def job(function: Job) -> Job:
    """Mark a function as a job so the CLI can discover it. Its behaviour is unchanged."""
    function.is_job = True
    return function


def is_job(candidate: object) -> bool:
    """Return whether ``candidate`` is a function decorated with :func:`job`."""
    return inspect.isfunction(candidate) and getattr(candidate, "is_job", False)
