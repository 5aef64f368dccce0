"""From raw documents to a training mix, in five stages.

Each stage takes (spark, docs, folder of landed tables) and returns what it
keeps; its result is written before the next stage reads it, so a lost
executor or a restart never goes back further than one stage. Empty tables
pass through every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pingframe.llm.columns import landed
from pingframe.llm.decontaminate import drop_contaminated
from pingframe.llm.mixing import mix_documents
from pingframe.llm.quality import GOOD, score_quality
from pingframe.llm.secrets import remove_secrets
from pingframe.llm.similar import keep_one_per_group
from pingframe.session import new_run_dir


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose text scores as bad."""
    scored, score = score_quality(docs, landed(spark, folder, "labels"))
    return scored.filter(F.col(score) >= GOOD).select(*docs.columns)


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_per_group(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents with passages of benchmark items."""
    return drop_contaminated(docs, landed(spark, folder, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in texts; every document stays."""
    return remove_secrets(docs, length="n_chars")


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training mix: documents in order, some repeated, with the epoch and
    the number of words that the mix takes."""
    servings, name = mix_documents(docs)
    return servings.select(*docs.columns, F.col(name["epoch"]).alias("mix_epoch"), F.col(name["served"]).alias("mix_words"),
                           F.col(name["finish_time"]).alias("mix_time"))


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_distinct),
    ("decontamination", keep_uncontaminated),
    ("secrets", mask_secrets),
    ("mixing", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the landed documents."""
    docs = landed(spark, folder, "documents")
    work = new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
