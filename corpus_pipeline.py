"""From raw documents to packed training sequences.

``STAGES`` names the steps in order.  Each takes (spark, docs, tables_dir) and returns a DataFrame;
``run`` writes every result to the shared work folder and hands the reread table to the next step.
All steps but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conformer.llm import exact_dedup, packing, quality_model, quality_rules, simhash
from conformer.llm.queries import documents, labels, tokenizer_file
from conformer.sources.scratch import stored


def quality_rules_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the latest policy of the quality rules."""
    return quality_rules.kept_documents(docs)


def quality_model_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier predicts to be good."""
    return quality_model.good_documents(docs, labels(spark, tables_dir))


def exact_dedup_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_copies(docs, keep="largest")


def near_dedup_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, that of the smallest id, of each group of near copies.

    Documents are told apart by id and text, as ids may be NULL or repeat; NULL ids come last.
    """
    row = F.struct(docs["doc_id"].isNull().alias("unnamed"), docs["doc_id"].alias("id"), exact_dedup.text_digest(docs).alias("digest"))
    groups = simhash.near_groups(docs.select(row.alias("doc_id"), "text"), shingle=4, max_distance=4)
    return exact_dedup.drop_rows(docs, groups.filter("NOT doc_id <=> component_id").select("doc_id.id", "doc_id.digest"))


def packing_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The remaining documents' pieces and their places in training sequences."""
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json").read_text())


STAGES = [
    ("quality rules", quality_rules_stage),
    ("quality classifier", quality_model_stage),
    ("exact dedup", exact_dedup_stage),
    ("SimHash near-dedup", near_dedup_stage),
    ("best-fit packing", packing_stage),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages applied to the documents of ``tables_dir``."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
