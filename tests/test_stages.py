import pytest
from respframe.plans import training
from respframe.plans.inputs import modelling_rows
from respframe.session import materialize

TINY_NETWORK = {
    "embedding_dim": 4,
    "hidden_dim": 8,
    "batch_size": 100,
    "workers": 2,
    "max_epochs": 1,
}


@pytest.fixture(scope="module")
def rows(spark, data_dir):
    return materialize(modelling_rows(spark, data_dir))


def predictions(scored_df):
    return (
        scored_df.where("prediction IS NOT NULL")
        .select("row_id", "prediction")
        .toArrow()
    )


def test_pipeline_job_predicts_holdout_rows(spark, learnable_dir):
    predictions_pdf = training.train_as_pipeline(spark, learnable_dir).toPandas()
    assert predictions_pdf.row_id.is_unique and set(predictions_pdf.split) == {
        "val",
        "test",
    }
    assert (
        (predictions_pdf.value - predictions_pdf.prediction) ** 2
    ).mean() < 0.9 * predictions_pdf.value.var()
