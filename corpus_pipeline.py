"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data folder) and returns a DataFrame; ``run``
writes every stage's result to the shared folder and hands it to the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import jobs
from orderlens.llm.exact_dedup import exact_duplicates
from orderlens.llm.mixing import mix_documents
from orderlens.llm.packing import pack_documents
from orderlens.llm.quality import quality_score, train_quality_model
from orderlens.llm.simhash import simhash_components
from orderlens.session import new_run_dir

QUALITY_THRESHOLD = 0.5


def row_key() -> Column:
    """What tells documents apart: the id and a digest of the text, since ids may be null or repeated."""
    return F.struct("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"))


def without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The documents whose key isn't in ``keys`` (key)."""
    return docs.join(keys, row_key().eqNullSafe(keys["key"]), "left_anti")


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are more likely junk than not."""
    model = train_quality_model(docs, jobs.table(spark, data_dir, "labels"))
    return docs.where(quality_score(model, F.col("text")) >= QUALITY_THRESHOLD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each distinct text, the one with the largest id."""
    found = exact_duplicates(docs.select(row_key().alias("key"), "text"), id_col="key").checkpoint()
    repeated = found.where("kept").groupBy("key").count().where("count > 1").select("key").checkpoint()
    left = without(docs, found.where("NOT kept").select("key").union(repeated))
    if repeated.isEmpty():
        return left
    # Rows with equal ids and texts stay or go together; of those that stay, one is taken.
    once = docs.join(repeated, row_key().eqNullSafe(repeated["key"]), "left_semi").dropDuplicates(["doc_id", "text"])
    return left.union(once)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    groups = simhash_components(docs.select(row_key().alias("key"), "text"), shingle_words=3, max_bits=3, id_col="key")
    return without(docs, groups.where("key <> component_id").select("key"))


def mix_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents of rarer languages until the languages have their target shares."""
    return mix_documents(docs, jobs.language_mixture(docs)[1])


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place all documents in sequences of 4096 tokens."""
    return pack_documents(docs, jobs.tokenizer_file(jobs.PACKING_TOKENIZER), end_id=jobs.END_ID,
                          capacity=jobs.SEQUENCE_TOKENS)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("exact dedup", drop_exact_copies),
    ("simhash near-dedup", drop_near_copies),
    ("language mixing", mix_languages),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder and return the packed sequences."""
    folder = new_run_dir(spark, "corpus")
    docs = jobs.table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
