"""Registry of the jobs that run on a data directory, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from swelter import models, streaming
from swelter.plans import (
    enrichment,
    history,
    ingest,
    monitoring,
    quality,
    recovery,
    reports,
    spatial,
    steps,
)

_PACKAGES = (
    ingest,
    enrichment,
    streaming,
    history,
    recovery,
    monitoring,
    quality,
    reports,
    spatial,
    models,
    steps,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(package, name) for package in _PACKAGES for name in package.__all__
}
