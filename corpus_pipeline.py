"""A training corpus from raw documents: good, unique, uncontaminated, without secrets, packed.

Each stage takes the documents that the one before kept and the folder with the
other tables.  ``run`` writes every stage's result, so a lost executor costs no
more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.llm.decontamination import remove_contaminated
from quarry.llm.near_duplicates import keep_one_per_group
from quarry.llm.packing import default_tokenizer, pack_documents
from quarry.llm.quality import keep_good_documents
from quarry.llm.secrets import redact_secrets
from quarry.sinks import Workspace
from quarry.sources import scan_table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return keep_good_documents(docs, scan_table(spark, sf_dir, "labels"))


def unique_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_per_group(docs)


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold passages of the benchmark."""
    return remove_contaminated(docs, scan_table(spark, sf_dir, "benchmark"))


def documents_without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask every secret in the texts."""
    return redact_secrets(docs)


def packed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents' token ids into pieces and give each a place in a training sequence."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality classifier", good_documents),
    ("near duplicates", unique_documents),
    ("benchmark decontamination", uncontaminated_documents),
    ("secret scans", documents_without_secrets),
    ("packing", packed_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the packed pieces."""
    ws = Workspace.fresh(spark, "corpus")
    docs = scan_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        ws.overwrite(stage(spark, docs, sf_dir), f"stage_{number}")
        docs = ws.read(f"stage_{number}")
    return docs
