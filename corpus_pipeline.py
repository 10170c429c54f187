"""Turn the documents table into packed training sequences.

Each stage reads what the one before kept, from Parquet, and all but the last return the
columns of the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.language import fit_dictionaries, held_out, identify_languages
from tripmart.llm.near_duplicates import near_duplicates
from tripmart.llm.packing import pack_documents
from tripmart.llm.quality import fit_grades, grade_documents, rated_documents
from tripmart.llm.secrets import masked
from tripmart.llm.tables import Scratch, if_small, set_apart, table


def language_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told."""
    dictionaries = fit_dictionaries(docs.where(~held_out()))
    texts, columns = set_apart(docs, "text")
    return identify_languages(texts, dictionaries).where("not rejected").select(columns)


def quality_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop poor and toxic documents, by a model of the rated ones."""
    model = fit_grades(rated_documents(docs, table(spark, sf_dir, "labels")))
    texts, columns = set_apart(docs, "text")
    return grade_documents(texts, model).where("selected").select(columns)


def duplicate_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    copies = near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(if_small(copies), "doc_id", "left_anti").select(*docs.columns)


def secret_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials by their kind."""
    return masked(docs)


def packing_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all documents into sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", language_stage),
    ("quality", quality_stage),
    ("near duplicates", duplicate_stage),
    ("secrets", secret_stage),
    ("packing", packing_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return the packed pieces."""
    scratch, docs = Scratch(spark, "corpus"), table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = scratch.save(stage(spark, docs, sf_dir), f"stage{number}")
        scratch.drop(f"stage{number - 1}")
    return docs
