"""Detect and remove training documents that contain benchmark items."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    length,
    lit,
    log1p,
    nullif,
    pmod,
    regexp_extract,
    regexp_replace,
    size,
    trim,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sluiceway.llm.arrays import (
    CHUNK_BYTES,
    to_list_array,
    rebatch_by_size,
    to_flat_bytes,
    slice_by_weight,
)
from sluiceway.llm.benchmark_index import (
    BenchmarkIndex,
    ContaminationRules,
    hash_words,
    build_bigrams,
)
from sluiceway.llm.frames import (
    select_texts_with_digest,
    materialize_to_scratch,
    exclude_documents,
)
from sluiceway.runtime import create_local_df, union_by_name

# Maximum words per index, in addition to the longest item. A full index uses about 50 MB per task.
INDEX_WORDS = 500_000

# Question boundaries in priority order: before "Answer:", at a question mark, at a sentence end.
_QUESTION_PATTERNS = (
    r"(?is)^(.*)\banswer *:",
    r"(?s)^(.*\?)\s+\S",
    r"(?s)^(.*[.!])\s+\S",
)


def split_questions_and_answers(benchmark: DataFrame) -> DataFrame:
    """Split each item's ``text`` into ``question`` and ``answer`` columns.

    The answer is the text after ``Answer:`` or after the last question, falling back to the last
    sentence. A single sentence is treated as a question with an empty answer.
    """
    text = col("text")
    candidates = [
        nullif(regexp_extract(text, pattern, 1), lit(""))
        for pattern in _QUESTION_PATTERNS
    ]
    questions_df = benchmark.select(
        "item_id", "text", coalesce(*candidates, text).alias("question")
    )
    remainder = text.substr(length("question") + 1, length(text))
    answer = trim(regexp_replace(remainder, r"(?i)^answer *:", ""))
    return questions_df.select("item_id", "question", answer.alias("answer"))


def find_contamination(
    docs: DataFrame, items: DataFrame, rules: ContaminationRules = ContaminationRules()
) -> DataFrame:
    """Match every passage against the benchmark ``items`` (``item_id``, ``question``, ``answer``).

    Returns one row per input row and leaked item: ``doc_id``, the text's ``digest``, ``item_id``,
    the best passage's BM25 ``score``, which part ``leaked`` (``question_and_answer``,
    ``question``, ``answer`` or ``excerpt``), ``matched_words``, ``question_overlap`` and
    ``answer_overlap``. The index is shipped to the executors, so documents are never shuffled. A
    large benchmark is split into several indexes that share global BM25 statistics, and each
    requires one pass over the documents.

    Null texts, questions and answers are treated as empty, and an empty question or answer has a
    null overlap. Ids are passed through, and duplicate items count once. Long texts are split into
    more passages rather than truncated. Other columns are ignored, and the result is empty if
    either input is empty.
    """
    schema = _build_contamination_schema(items)
    match_dfs = _search_indexes_sequentially(docs, _build_indexes(items, rules), schema)
    return (
        union_by_name(match_dfs)
        if match_dfs
        else create_local_df(docs.sparkSession, [], schema)
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rules: ContaminationRules = ContaminationRules()
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, preserving all columns.

    The first index is applied as a filter, which avoids a shuffle. Matches from any remaining
    indexes are removed with an anti join, so no task holds more than one index in memory.
    """
    indexes = _build_indexes(items, rules)
    if (first_index := next(indexes, None)) is None:
        return docs
    if match_dfs := _search_indexes_sequentially(
        docs, indexes, _build_contamination_schema(items)
    ):
        docs = exclude_documents(docs, union_by_name(match_dfs))
    return docs.where(_is_uncontaminated(coalesce("text", lit("")), first_index))


def _build_contamination_schema(items: DataFrame) -> StructType:
    return StructType.fromDDL(
        f"doc_id long, digest binary, {items.select('item_id').schema.toDDL()}, score double,"
        " leaked string, matched_words long, question_overlap double, answer_overlap double"
    )


def _search_indexes_sequentially(
    docs: DataFrame, indexes: Iterable[BenchmarkIndex], schema: StructType
) -> list[DataFrame]:
    """Materialize each index's matches so the index can be freed before the next is searched."""
    return [
        materialize_to_scratch(_search_index(docs, index, schema)) for index in indexes
    ]


def _is_uncontaminated(text: Column, index: BenchmarkIndex) -> Column:
    def compute_clean_mask(texts: pa.Array) -> pa.Array:
        is_clean = np.ones(len(texts), bool)
        for chunk in slice_by_weight(np.diff(to_flat_bytes(texts)[1]), CHUNK_BYTES):
            is_clean[chunk][[row for row, _ in index.leaks(texts[chunk])]] = False
        return pa.array(is_clean)

    return arrow_udf(compute_clean_mask, "boolean")(text)


def _tokenize_items(items: DataFrame) -> DataFrame:
    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "text"):
            words, offsets = hash_words(batch["text"])
            yield pa.record_batch(
                {
                    "item_id": batch["item_id"],
                    "words": to_list_array(words.view(np.int64), offsets),
                    "terms": to_list_array(*build_bigrams(words, offsets)),
                    "question_words": np.diff(hash_words(batch["question"])[1]),
                }
            )

    texts_df = items.select(
        "item_id",
        coalesce("question", lit("")).alias("question"),
        concat_ws(" ", "question", "answer").alias("text"),
    )
    item_id_ddl = items.select("item_id").schema.toDDL()
    schema = f"{item_id_ddl}, words array<long>, terms array<long>, question_words long"
    return texts_df.mapInArrow(tokenize_batches, schema).distinct()


def _build_indexes(
    items: DataFrame, rules: ContaminationRules
) -> Iterator[BenchmarkIndex]:
    """Yield size-bounded indexes that together cover all items of at least ``min_item_words``."""
    word_count = size("words")
    items = materialize_to_scratch(
        _tokenize_items(items).where(word_count >= rules.min_item_words)
    )
    num_items, total_words, max_item_words = items.agg(
        count("*"), F.sum(word_count), F.max(word_count)
    ).first()
    if not num_items:
        return
    terms = explode(array_distinct("terms")).alias("term")
    idf = log1p((num_items - count("*") + 0.5) / (count("*") + 0.5)).alias("idf")
    idf_df = items.select(terms).groupBy("term").agg(idf)
    for partition_filter in _build_partition_filters(
        items, total_words, INDEX_WORDS + max_item_words
    ):
        partition_df = items.where(partition_filter)
        idf_table = idf_df.join(
            partition_df.select(terms), "term", "left_semi"
        ).toArrow()
        if len(idf_table):
            yield BenchmarkIndex(
                partition_df.drop("terms").toArrow(),
                idf_table,
                total_words / num_items - 1,
                rules,
            )


def _build_partition_filters(items: DataFrame, words: int, limit: int) -> list[Column]:
    """Return predicates that hash-partition the items into groups of at most ``limit`` words."""
    num_partitions, max_partition_words = 1, words
    item_hash = xxhash64("item_id", "words", "question_words")
    while max_partition_words > limit:
        num_partitions = max(
            num_partitions + 1, num_partitions * max_partition_words // limit
        )
        sizes_df = items.groupBy(pmod(item_hash, num_partitions)).agg(
            F.sum(size("words")).alias("words")
        )
        max_partition_words = sizes_df.agg(F.max("words")).first()[0]
    return [
        pmod(item_hash, num_partitions) == partition_id
        for partition_id in range(num_partitions)
    ]


def _search_index(
    docs: DataFrame, index: BenchmarkIndex, schema: StructType
) -> DataFrame:
    arrow_schema = to_arrow_schema(schema)

    def search_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "text"):
            matches = [
                {name: batch[name][row].as_py() for name in ("doc_id", "digest")}
                | evidence
                for row, evidence in index.leaks(batch["text"])
            ]
            yield pa.RecordBatch.from_pylist(matches, arrow_schema)

    return select_texts_with_digest(docs).mapInArrow(search_batches, schema)
