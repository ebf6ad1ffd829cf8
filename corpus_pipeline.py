"""Prepare documents for training: from raw documents to a clean, mixed corpus.

Each stage reads what the one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martsmith.llm import queries
from martsmith.session import new_run_dir

STAGES = [
    ("quality", queries.keep_good_quality),
    ("near_duplicates", queries.keep_one_of_each_group),
    ("decontamination", queries.drop_contaminated),
    ("personal_data", queries.mask_personal_data),
    ("mix", queries.mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder and return the mixed corpus."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
