"""Streaming inference for requested user-movie pairs."""

from pyspark.sql import DataFrame, SparkSession

from starloom import schemas
from starloom.models.factors import predict_qualifying
from starloom.operators.projection import conform_to_schema
from starloom.plans.model_choice import ModelChoice
from starloom.sources.dataset import open_dataset
from starloom.sources.workspace import scratch_scope
from starloom.streaming.runner import TriggerSettings, StreamJob


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model: ModelChoice = ModelChoice(),
    pace: TriggerSettings = TriggerSettings(),
) -> DataFrame:
    """Append a prediction for each incoming request to ``scored_requests``.

    A new model is saved before the stream starts and reloaded on restart. Predictions for unseen
    users and movies fall back to the training mean.
    """
    job = StreamJob(spark, out_dir, pace)
    with scratch_scope(spark):
        saved_model = model.resume(open_dataset(spark, data_dir), job)
    table = job.versioned("scored_requests", schema=schemas.SCORED_REQUESTS)

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.has_batch(batch_id):
            predictions_df = predict_qualifying(saved_model, batch_df)
            table.commit(
                conform_to_schema(predictions_df, schemas.SCORED_REQUESTS),
                batch=batch_id,
            )

    requests_df = job.read_stream(
        data_dir, "qualifying_pairs", schemas.STAGED_QUALIFYING
    )
    job.run(job.to_handler(requests_df, "scored_requests", score_batch))
    return table.read()
