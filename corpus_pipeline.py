"""Corpus pipeline: from raw documents to token ids, one Parquet table for each stage."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from vigia.llm.decontamination import remove_test_passages
from vigia.llm.near_duplicates import keep_one_of_each_group
from vigia.llm.passages import remove_repeated_passages
from vigia.llm.pieces import encode_pieces
from vigia.llm.quality import keep_good_documents
from vigia.session import Workspace, table_path


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that the classifier, learned from ``labels``, rejects."""
    return keep_good_documents(docs, spark.read.parquet(table_path(tables_dir, "labels")))


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each near-duplicate group."""
    return keep_one_of_each_group(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leaves each long passage in one document only."""
    return remove_repeated_passages(docs)


def decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts out passages of the ``benchmark`` table."""
    return remove_test_passages(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))


def sentence_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encodes what is left with the SentencePiece model in ``$TOKENIZER_DIR``."""
    return encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("decontamination", decontamination),
    ("sentence_pieces", sentence_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents table.

    Each stage's result is written to the shared folder and read back, so a lost
    executor never repeats an earlier stage.
    """
    folder = Workspace.for_tables(spark, tables_dir).path(f"corpus/{uuid.uuid4().hex}")
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
