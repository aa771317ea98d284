"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, sha2, substring, unhex

from sluiceway.runtime import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` cast to long and ``text`` with nulls replaced by empty strings."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        coalesce("text", lit("")).alias("text"),
    )


def content_digest(content: Column) -> Column:
    """Return the first 128 bits of the SHA-256 hash as a join key. Null is treated as empty."""
    hex_digest = sha2(coalesce(content.cast("binary"), lit(b"")), 256)
    return unhex(substring(hex_digest, 1, 32))


def select_texts_with_digest(docs: DataFrame) -> DataFrame:
    """Return ``select_texts`` plus a text ``digest`` to distinguish rows that share an id."""
    return select_texts(docs).withColumn("digest", content_digest(col("text")))


def document_join_condition(docs: DataFrame, keys_df: DataFrame) -> Column:
    """Build the condition that joins documents to materialized ``doc_id`` and ``digest`` keys."""
    digest_matches = content_digest(docs["text"]) == keys_df["digest"]
    return digest_matches & docs["doc_id"].eqNullSafe(keys_df["doc_id"])


def exclude_documents(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``keys_df`` on ``doc_id`` and ``digest``, preserving all columns."""
    keys_df = materialize_for_hash_join(keys_df.select("doc_id", "digest").distinct())
    return docs.join(keys_df, document_join_condition(docs, keys_df), "left_anti")


def materialize_for_hash_join(df: DataFrame) -> DataFrame:
    """Materialize results with one row per document and hint a shuffle hash join to the corpus.

    The results grow with the corpus, so they are never broadcast. A hash join also avoids sorting
    the texts.
    """
    return materialize_to_scratch(df).hint("shuffle_hash")


def materialize_to_scratch(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared scratch storage and let Spark clean up its upstream shuffle files.

    Downstream steps read the written table, even after an executor is lost. A multi-step job
    therefore needs only enough executor disk for its largest step.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
