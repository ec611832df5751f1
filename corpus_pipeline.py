"""From raw documents to token ids for training, in stages.

Each stage is a function of (spark, docs, tables_dir) that returns a frame.
``run`` writes each stage's result to the shared folder named by
``spark.checkpoint.dir`` and reads it back for the next one, so a failed stage
never repeats the ones before it.  All stages but the last return the columns
of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.exact_duplicates import exact_duplicates
from tillroll.llm.jobs import MIX_REST, MIX_WEIGHTS, piece_model
from tillroll.llm.language import UNDETERMINED, fit_language_model, has_letters, predict_language
from tillroll.llm.mixing import mix_sources
from tillroll.llm.near_duplicates import near_duplicates
from tillroll.llm.pieces import encode_and_decode
from tillroll.session import stored, stored_alone
from tillroll.sources.pos import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops texts in which no language can be told: null, empty or without letters.

    A language that is told rejects nothing, whichever it is.  If no document
    has a ``lang`` to learn from, texts with letters stay as well."""
    model = fit_language_model(docs)
    if model is None:
        return docs.where(has_letters("text"))
    return predict_language(docs, model).where(F.col("lang_pred") != UNDETERMINED).select(docs.columns)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one row of each text, also where rows are repeated under one doc_id."""
    groups = exact_duplicates(docs).where("group_size > 1").groupBy("text_sha256")
    chosen = F.count_if(F.col("kept"))
    groups = stored(groups.agg(F.first("keep_id").alias("keep_id"), chosen.alias("rows_kept")), "repeated_texts")
    digests = docs.withColumn("text_sha256", F.sha2(F.coalesce("text", F.lit("")), 256))
    left = digests.join(groups, "text_sha256", "left").where(
        F.col("rows_kept").isNull() | F.col("doc_id").eqNullSafe(F.col("keep_id"))
    )
    if groups.where("rows_kept > 1").isEmpty():
        return left.select(docs.columns)
    several = F.coalesce(F.col("rows_kept") > 1, F.lit(False))
    return left.where(~several).unionByName(left.where(several).dropDuplicates(["text_sha256"])).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of similar texts.

    Different texts under one doc_id, or without any, are documents of their
    own: a hash of id and text stands in for their doc_id."""
    shared = docs.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL")
    shared = stored(shared.select(F.col("doc_id").alias("shared_id")), "shared_ids")
    own = F.col("doc_id").eqNullSafe(F.col("shared_id"))
    if shared.isEmpty():
        keyed = docs.withColumn("row_key", F.col("doc_id"))
    else:
        found = docs.join(shared.withColumn("is_shared", F.lit(True)), own, "left")
        keyed = found.withColumn("row_key", F.when(F.col("is_shared"), F.xxhash64("doc_id", "text")).otherwise(F.col("doc_id")))

    def dropped_keys() -> DataFrame:
        decisions = near_duplicates(keyed.select(F.col("row_key").alias("doc_id"), "text"))
        return decisions.where(~F.col("kept")).select(F.col("doc_id").alias("row_key")).distinct()

    dropped = stored_alone(dropped_keys, "dropped_documents")
    return keyed.join(dropped, "row_key", "left_anti").select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats or leaves out documents until sources have their target shares."""
    return mix_sources(docs, MIX_WEIGHTS, MIX_REST)


def encode_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Adds the SentencePiece ids of each text and the text they decode to."""
    return encode_and_decode(docs, piece_model())


STAGES = [
    ("language", keep_known_languages),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_to_weights),
    ("token ids", encode_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents of a table folder."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
