"""Find documents with equal texts and keep the one with the smallest doc_id.

Every task first merges the copies among its own rows in Patricia tries, so a
text that a third of all rows share leaves each task once. What is left is
dealt out by length and content hash and sorted by text, and tries take the
full byte strings again: the terminal node of a text holds its owner. Texts come
in the order in which a trie is traversed. Once a trie is full, all its subtrees
are therefore complete, and it is written out before the next text begins.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.llm.common import table
from payrisk.llm.tries import NODE_BYTES, PatriciaTrie

#: Bytes that one task's trie takes before it is written out, and bytes of text written at a time.
TRIE_BYTES, BATCH_BYTES = 32 << 20, 8 << 20

_COPIES = pa.schema([("length", pa.int64()), ("text_sha256", pa.string()), ("text", pa.binary()),
                     ("owner", pa.int64()), ("copies", pa.int64())])
_OWNERS = pa.schema([field for field in _COPIES if field.name != "text"])


def normalised(text: str = "text") -> Column:
    """The text with each run of ASCII white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _full_tries(batches: Iterator[pa.RecordBatch]) -> Iterator[PatriciaTrie]:
    """Tries of (text, owner, copies) rows; rows of one text that follow each other share one."""
    trie, last = PatriciaTrie(), None
    for batch in batches:
        for text, owner, copies in zip(*(column.to_pylist() for column in batch.columns)):
            if trie.n_bytes > TRIE_BYTES and text != last:
                yield trie
                trie = PatriciaTrie()
            trie.add(text, owner, copies)
            last = text
    if last is not None:
        yield trie


def _merged(schema: pa.Schema):
    """(text, owner, copies) rows to one row, with the columns of ``schema``, for each text in a trie."""
    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for trie in _full_tries(batches):
            rows, size = [], 0
            for text, owner, copies in trie.strings():
                rows.append({"length": len(text), "text_sha256": sha256(text).hexdigest(), "text": text,
                             "owner": owner, "copies": copies})
                size += len(text) + NODE_BYTES
                if size > BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)
    return merged


def text_owners(docs: DataFrame) -> DataFrame:
    """One row per distinct text: length, text_sha256, keep_id, group_size."""
    copies = (docs.select(normalised().cast("binary").alias("text"), F.col("doc_id").cast("long"),
                          F.lit(1).cast("long").alias("copies"))
                  .mapInArrow(_merged(_COPIES),
                              "length long, text_sha256 string, text binary, owner long, copies long"))
    return (copies.repartition("length", "text_sha256").sortWithinPartitions("text")
                  .select("text", "owner", "copies")
                  .mapInArrow(_merged(_OWNERS), "length long, text_sha256 string, owner long, copies long")
                  .withColumnsRenamed({"owner": "keep_id", "copies": "group_size"}))


def find_copies(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they differ in nothing but runs of ASCII white space;
    a null text counts as empty. The row with the smallest doc_id of equal texts
    is kept; a null doc_id counts as the largest. Repeated rows of one doc_id
    share its fate. An empty table gives no rows. Other columns are ignored.
    """
    text = normalised()
    rows = docs.select("doc_id", F.sha2(text, 256).alias("text_sha256"))
    owners = text_owners(docs).select("text_sha256", "keep_id", "group_size")
    return (rows.join(owners, "text_sha256")
                .select("doc_id", "keep_id", "group_size",
                        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """One document of each text, with all its columns: that with the smallest doc_id.

    Of several rows with this doc_id and text any one stays.
    """
    # One key for both steps, so that the documents are dealt out once.
    key = lambda digest, doc_id: F.concat_ws(" ", digest, F.col(doc_id).cast("long").cast("string"))
    kept = text_owners(docs).select(key("text_sha256", "keep_id").alias("__key"))
    return (docs.withColumn("__key", key(F.sha2(normalised(), 256), "doc_id"))
                .join(kept, "__key", "left_semi")
                .dropDuplicates(["__key"])
                .drop("__key"))


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group all documents by equal text and say which row of each group stays."""
    return find_copies(table(spark, sf_dir, "documents"))
