"""Persist model predictions and their evaluation metrics on held-out data."""

import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from hearthline.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class ScoringReport(NamedTuple):
    """The written predictions and their metrics. Metric values are None if the test set is empty."""

    predictions: DataFrame
    metrics: dict[str, float | None]


def publish_predictions(
    warehouse: Warehouse,
    table_name: str,
    predictions: DataFrame,
    evaluate: Callable[[DataFrame], DataFrame],
) -> ScoringReport:
    """Write the predictions to `table_name`, then append their metrics to `<table_name>_metrics` and log them."""
    written = warehouse.table(table_name).replace(predictions)
    metrics = (
        warehouse.table(f"{table_name}_metrics")
        .append(evaluate(written))
        .first()
        .asDict()
    )
    log.info("Held-out metrics of %s: %s", table_name, metrics)
    return ScoringReport(written, metrics)
