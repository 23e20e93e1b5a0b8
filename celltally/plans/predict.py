"""Write the predictions of a model trained on manual labels, with its score on the held-out cells."""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame

from celltally.operators.cells.labels import Prediction
from celltally.sinks.files import Mode, open_outputs
from celltally.sinks.table import write_table

EVALUATION_FILE = "evaluation.json"

logger = logging.getLogger(__name__)


def publish_prediction(
    prediction: Prediction, output: str, mode: Mode | str = Mode.ERROR
) -> DataFrame:
    """Write the table `predictions` and evaluation.json, log the score, and return the stored rows."""
    (run,) = open_outputs([output], mode, job="predict", metric=prediction.metric)
    predictions = write_table(prediction.rows, run, "predictions")
    evaluation = json.dumps(
        {prediction.metric: prediction.score, "test_cells": prediction.test_cells}
    )
    run.publish(EVALUATION_FILE, [evaluation.encode()])
    run.mark_complete()
    logger.info("held-out evaluation in %s: %s", output, evaluation)
    return predictions
