"""The operators bound to the tables of a data folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from orderlens.llm.embedding_dedup import embedding_components
from orderlens.llm.exact_dedup import exact_duplicates
from orderlens.llm.html_extraction import extract_pages
from orderlens.llm.language_id import identify_languages
from orderlens.llm.line_dedup import remove_repeated_lines
from orderlens.llm.mixing import Mixture, document_rates, fit_mixture, learn_domains, measure_documents
from orderlens.llm.packing import pack_documents
from orderlens.llm.quality import score_quality
from orderlens.llm.simhash import simhash_components
from orderlens.llm.token_counts import count_tokens

SEQUENCE_TOKENS = 4096
END_ID = 1
PACKING_TOKENIZER = "word_bpe_49k.json"

# Share of each language in the mixture's tokens.
LANGUAGE_WEIGHTS = {"en": 0.50, "de": 0.18, "fr": 0.18, "es": 0.14}


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place every document in training sequences of 4096 tokens."""
    return pack_documents(table(spark, data_dir, "documents"), tokenizer_file(PACKING_TOKENIZER),
                          end_id=END_ID, capacity=SEQUENCE_TOKENS)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word SimHash fingerprints differ in at most three bits."""
    return simhash_components(table(spark, data_dir, "documents"), shingle_words=3, max_bits=3)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens of every document and flag those over 512."""
    return count_tokens(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents with identical texts and the one of each group that stays."""
    return exact_duplicates(table(spark, data_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link embeddings with a cosine of 0.9 or more and keep one of each component."""
    return embedding_components(table(spark, data_dir, "embeddings"), least_cosine=0.9)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text of every web page."""
    return extract_pages(table(spark, data_dir, "pages"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a model learnt from the labelled ones."""
    return score_quality(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every web page, with all documents as labelled texts."""
    return identify_languages(table(spark, data_dir, "pages"), table(spark, data_dir, "documents"))


def language_mixture(docs: DataFrame) -> tuple[DataFrame, Mixture]:
    """Documents with their tokens and languages, and the mixture that brings the languages to their target shares.

    Every document appears at least once.
    """
    model = learn_domains(docs, "doc_id", "text", "lang")
    measured = measure_documents(docs, model, tokenizer_file(PACKING_TOKENIZER), "doc_id", "text")
    return measured, fit_mixture(measured, model, LANGUAGE_WEIGHTS, least=1.0)


def language_mixture_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rates that bring the languages to their target shares and keep every document at least once."""
    return document_rates(*language_mixture(table(spark, data_dir, "documents")))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete passages of 50 words or more that an earlier document already has."""
    return remove_repeated_lines(table(spark, data_dir, "documents"))
