"""Five-stage pipeline that turns a raw corpus into packed training sequences."""

from pyspark.sql import DataFrame, SparkSession

from starloom.llm import stages
from starloom.sources.workspace import frees_scratch, release

STAGES = [
    ("quality_classifier", stages.filter_by_quality),
    ("simhash_near_dedup", stages.keep_one_per_group),
    ("substring_dedup", stages.cut_repeats),
    ("benchmark_decontamination", stages.decontaminate),
    ("best_fit_packing", stages.plan_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packing plan.

    Each stage's output is written to shared storage as Parquet and read back by the next stage.
    A stage's input and intermediate tables are deleted as soon as it completes.
    """
    docs = stages.load_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        stage_input = docs
        docs = frees_scratch(stage)(spark, docs, sf_dir)
        release(stage_input)
    return docs
