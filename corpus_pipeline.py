"""Turn raw documents into a training corpus, one stage after the other.

Each stage takes (spark, documents, folder of the other tables) and returns the
documents that it keeps. `run` writes each result as a table in the shared
folder, so that a lost executor costs no finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import jobs
from ledgerlens.llm.decontamination import find_benchmark_text
from ledgerlens.llm.near_dedup import near_duplicates
from ledgerlens.llm.personal_data import find_personal_data, fit_proposals
from ledgerlens.llm.toxicity import fit_toxicity, score_toxicity
from ledgerlens.session import new_output_dir
from ledgerlens.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    model = fit_toxicity(docs, read_table(spark, base_dir, "labels"))
    return score_toxicity(docs, model).where("score < 0.5").select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near copies."""
    return docs.join(near_duplicates(docs).where("not kept").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in evaluation items."""
    return find_benchmark_text(docs, read_table(spark, base_dir, "benchmark")).where("not contaminated").select("document.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    found = find_personal_data(docs, fit_proposals(docs))
    changed = {"text": F.col("masked_text")}
    if "n_chars" in docs.columns:
        length = F.length("masked_text").cast(docs.schema["n_chars"].dataType)
        changed["n_chars"] = F.when(F.col("document.n_chars").isNotNull(), length)
    return found.select(*[changed.get(c, F.col(f"document.`{c}`")).alias(c) for c in docs.columns])


def mix_to_targets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Sample half of the tokens, with more even sources, languages and topics."""
    return jobs.mix(docs).where("kept").select("document.*")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal data", mask_personal_data),
    ("source mixing", mix_to_targets),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the table `documents`."""
    docs, folder = read_table(spark, base_dir, "documents"), new_output_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
