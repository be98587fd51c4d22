"""Train on the data directory in argv, once normally and once with injected task failures.

Only first task attempts fail, so retries should produce the same model. A test runs this script
in a separate process because task retries are configured for the whole Spark application.
"""

import sys

import numpy as np
from pyspark import TaskContext

from newsgauge.operators.linear import LinearSvm
from newsgauge.operators.training import fit_model
from newsgauge.plans import inputs
from newsgauge.session import build_session


class FailingSvm(LinearSvm):
    @staticmethod
    def loss(signed_margins):
        task_context = TaskContext.get()
        if task_context.attemptNumber() == 0 and task_context.stageId() % 3 == 0:
            raise OSError("this failure is made up for the test")
        return LinearSvm.loss(signed_margins)


spark = build_session(2, {"spark.master": "local[2, 4]"})
spark.sparkContext.setLogLevel("OFF")
examples, vectorizer = inputs.build_corpus_features(spark, sys.argv[1])
calm, disturbed = (
    fit_model(examples, vectorizer.width, svm_cls())
    for svm_cls in (LinearSvm, FailingSvm)
)
np.testing.assert_allclose(disturbed.coef, calm.coef, atol=1e-12)
