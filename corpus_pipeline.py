"""Clean a corpus for language-model training, stage by stage.

Each stage takes the documents that the one before it kept. All but the last
return documents again; the last returns token ids.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from vigilo.llm import bpe, decontamination, near_duplicates, repeats, toxicity
from vigilo.session import checkpoint_dir
from vigilo.sources.tables import read_table

STAGES = [
    ("toxicity", toxicity.drop_toxic),
    ("near_duplicates", near_duplicates.drop_near_duplicates),
    ("repeated_passages", repeats.strip_repeats),
    ("decontamination", decontamination.drop_contaminated),
    ("tokens", bpe.encode_documents),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of ``root``; each result is written to the shared folder and read back."""
    docs = read_table(spark, root, "documents")
    base = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{base}/{name}")
        docs = spark.read.parquet(f"{base}/{name}")
    return docs
