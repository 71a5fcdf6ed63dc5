"""From raw documents to token ids of a training mixture.

``run(spark, folder)`` takes the documents of a source folder through all
stages. Each stage is written as Parquet and read again, so a stage never
repeats the work of those before it and survives lost executors. Columns beyond
those of documents pass through, whatever their names; only names that begin with
two underscores are taken.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerwise.llm import mixing, pieces, quality_model, repeats, simhash
from layerwise.llm.common import settle
from layerwise.sources.tables import read_source


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with __doc_key, a number made of doc_id and text: it is never
    null, differs between documents that share an id, and follows the order of
    doc_id. Documents without an id come after usual ids."""
    part = lambda seed, bits: F.shiftrightunsigned(F.xxhash64("text", F.lit(seed)), 64 - bits)
    high = F.coalesce(F.col("doc_id"), F.lit(1 << 62) + part(1, 62)).cast("decimal(19,0)")
    return docs.withColumn("__doc_key", (high * F.lit(Decimal(1 << 63)) + part(0, 63).cast("decimal(19,0)")).cast("decimal(38,0)"))


def _only(keyed: DataFrame, keys: DataFrame) -> DataFrame:
    """The documents whose __doc_key is among ``keys`` (column __key)."""
    return keyed.join(keys, F.col("__doc_key") == F.col("__key"), "left_semi")


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts. Repeated rows stay repeated."""
    weights = quality_model.fit_quality(docs, read_source(spark, sf_dir, "labels"))
    scored = quality_model.with_scores(docs, weights, score_col="__score")
    return scored.where(F.col("__score") >= quality_model.GOOD_FROM).select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near duplicates, that of the smallest
    id. Of repeated rows one is left; different texts that share an id, or have
    none, are documents of their own."""
    keyed = _keyed(docs)
    groups = simhash.near_duplicates(keyed, "__doc_key")
    first = _only(keyed, groups.where("__doc_key = component_id").select(F.col("__doc_key").alias("__key")))
    return first.dropDuplicates(["__doc_key"]).select(*docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that repeat from earlier ones. A
    document of which nothing is left goes; one that loses nothing keeps its
    text as it is. Repeated rows lose the same words and stay repeated."""
    keyed = _keyed(docs)
    found = repeats.repeated_passages(keyed, "__doc_key").where("n_removed > 0").groupBy(F.col("__doc_key").alias("__key")).agg(F.first("kept_text").alias("__new_text"))
    text = F.coalesce("__new_text", "text")
    changed = keyed.join(found, F.col("__doc_key") == F.col("__key"), "left").where("__new_text is null or __new_text != ''")
    return changed.withColumns({"text": text, "n_chars": F.when(F.col("__new_text").isNull(), F.col("n_chars")).otherwise(F.length(text))}).select(*docs.columns)


def mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mixture: every document as often as the mix takes it,
    better ones first. The classifier, learned from the source folder's
    documents, gives their quality weights. Repeated rows of a source are taken
    equally often."""
    weights = quality_model.fit_quality(read_source(spark, sf_dir, "documents"), read_source(spark, sf_dir, "labels"))
    keyed = _keyed(docs)
    scored = quality_model.with_scores(keyed.select("__doc_key", "source", "text"), weights, score_col="__score")
    copies = mixing.mix(scored, (5.0, 2.0, 1.0), "__doc_key", quality_col="__score").where("copies > 0")
    copies = copies.groupBy(F.col("__doc_key").alias("__key"), F.col("source").alias("__of_source")).agg(F.max("copies").alias("__times"))
    taken = keyed.join(copies, (F.col("__doc_key") == F.col("__key")) & F.col("source").eqNullSafe(F.col("__of_source")))
    return taken.withColumn("__copy", F.explode(F.sequence(F.lit(1), "__times"))).select(*docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the mixture: doc_id, n_tokens, token_ids, restored."""
    return pieces.encode_documents(docs, pieces.model_bytes())


STAGES = [
    ("quality classifier", good_quality),
    ("simhash near-dedup", distinct_documents),
    ("substring dedup", without_repeated_passages),
    ("mixing sources", mixture),
    ("sentencepiece encoding", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_source(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir), "pipeline")
    return docs
