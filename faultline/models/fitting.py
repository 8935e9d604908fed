"""Logistic regression fitting with a warning on non-convergence."""

import logging
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import DataFrame

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StoppingCriteria:
    """Training stops when the loss or gradient converges within ``tolerance``, or after ``max_iterations``."""

    max_iterations: int = 100
    tolerance: float = 1e-4

    def fit(
        self, estimator: LogisticRegression, examples: DataFrame
    ) -> LogisticRegressionModel:
        """Fit the model, logging a warning if it reaches the iteration limit."""
        model = (
            estimator.setMaxIter(self.max_iterations)
            .setTol(self.tolerance)
            .fit(examples)
        )
        if model.summary.totalIterations >= self.max_iterations:
            losses = model.summary.objectiveHistory[-2:]
            log.warning(
                "The fit did not converge in %d iterations; its last losses: %s",
                self.max_iterations,
                losses,
            )
        return model
