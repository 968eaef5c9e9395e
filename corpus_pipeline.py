"""Five-stage pipeline that turns raw documents into packed training sequences."""

from pyspark.sql import DataFrame, SparkSession

from camtally.llm import recipe
from camtally.sources.files import Files
from camtally.sources.tables import Tables
from camtally.sources.workspace import discarding_intermediates, materialize, new_folder

STAGES = [
    ("toxicity", recipe.remove_toxic),
    ("line_dedup", recipe.remove_boilerplate),
    ("near_dedup", recipe.remove_near_duplicates),
    ("mixing", recipe.sample_mixture),
    ("packing", recipe.pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed segments.

    Each stage is materialized as Parquet on shared storage, so losing an executor recomputes at
    most part of one stage. A stage's output is deleted as soon as the next one is written.
    """
    docs_df = Tables(spark, sf_dir).other("documents")
    prev_stage_dir = None
    for stage_name, stage_fn in STAGES:
        stage_dir = new_folder(spark, stage_name)
        with discarding_intermediates(spark):
            docs_df = materialize(stage_fn(spark, docs_df, sf_dir), "rows", stage_dir)
        if prev_stage_dir:
            Files(spark, prev_stage_dir).remove_own(prev_stage_dir)
        prev_stage_dir = stage_dir
    return docs_df
