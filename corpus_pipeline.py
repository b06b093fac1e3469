"""From raw documents to training batches, in five stages.

Each stage takes (spark, docs, sf_dir), works on all documents that the one
before it kept and returns documents with the same columns; the last returns
packed sequences. Between stages the documents are written as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payrisk.llm.common import table
from payrisk.llm.exact_dedup import drop_copies
from payrisk.llm.language import keep_identified
from payrisk.llm.mixing import mix_sources
from payrisk.llm.packing import pack_documents
from payrisk.llm.similar import keep_one_of_similar
from payrisk.plans.materialize import materialize


def identify(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Name each document's language where it is missing; those without letters go."""
    return keep_identified(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_copies(docs)


def deduplicate_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose five-word shingles agree to 80 %."""
    return keep_one_of_similar(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Even out the sources: every document once at least, and none over twice."""
    return mix_sources(docs).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents into sequences and fill training batches with them.

    Rows carry no order, so packing itself keeps the mix: every batch draws from all
    documents alike, and the copies of a repeated one lie far apart.
    """
    return pack_documents(docs, with_text=True)


STAGES = [
    ("identify languages", identify),
    ("drop exact copies", deduplicate),
    ("drop near copies", deduplicate_similar),
    ("mix sources", mix),
    ("pack batches", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the snapshot's documents."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
