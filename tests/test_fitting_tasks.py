"""Tests that training passes use at most one task per core, regardless of input partition count."""

from unittest.mock import patch

from pyspark.ml.classification import LogisticRegression

from stintworks.ml import fitting
from stintworks.ml.tasks import LOGISTIC, PIT
from tests.test_ensembles import make_fitter


def spy_on(target, name):
    return patch.object(target, name, autospec=True, side_effect=getattr(target, name))


def test_logistic_fit_reads_all_rows_with_at_most_one_partition_per_core(
    spark, monkeypatch
):
    num_cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(fitting, "_partitions", lambda rows: 3 * num_cores)
    with make_fitter(spark, PIT) as fitter, spy_on(
        LogisticRegression, "fit"
    ) as fit_spy:
        fitter.fit(PIT.families[LOGISTIC])
        training_df = fit_spy.call_args.args[1]
        assert training_df.rdd.getNumPartitions() <= num_cores
        assert training_df.count() == fitter.size
