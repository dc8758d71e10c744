"""Registry of classifiers by name.

To compare another classifier, add an entry here, for example with ``mllib.from_mllib``, and add a row
for it to the models table.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame

from foldwise.models import dummy, knn, logistic, svm, tree
from foldwise.models.training import TrainingData
from foldwise.schema import BASELINE


@dataclass(frozen=True)
class Classifier:
    """A classifier whose ``fit`` maps training data and tasks to rows of ``blocks.PARTIAL_RESULT_SCHEMA``."""

    fit: Callable[[TrainingData, DataFrame], DataFrame]
    params: Collection[str] = ()
    # Whether it optimises a decision boundary, and so needs at least two classes and may fail to converge.
    seeks_boundary: bool = False


CLASSIFIERS = {
    BASELINE: Classifier(dummy.fit),
    "logistic": Classifier(logistic.fit, ["C"], seeks_boundary=True),
    "svm_linear": Classifier(svm.fit_linear, ["C"], seeks_boundary=True),
    "svm_rbf": Classifier(svm.fit_radial, ["C", "gamma"], seeks_boundary=True),
    "tree": Classifier(tree.fit, ["max_depth", "min_samples_leaf"]),
    "knn": Classifier(knn.fit, ["n_neighbors", "weights", "metric"]),
}
