"""The operators as jobs over whole tables, each a function of ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagsift.llm.exact_dedup import mark_copies
from tagsift.llm.mixing import mix_sources
from tagsift.llm.packing import pack
from tagsift.llm.personal_data import personal_data_report
from tagsift.llm.secret_scan import secret_report
from tagsift.llm.shingle_join import join_similar
from tagsift.llm.tables import read_documents, read_table
from tagsift.llm.token_alignment import align_tokenizers
from tagsift.llm.toxicity import learn_lexicon, score_toxicity
from tagsift.llm.url_filter import judge_urls
from tagsift.llm.vector_forest import near_vectors
from tagsift.llm.warc import archive_round_trip
from tagsift.llm.winnowing import edited_fingerprints


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    return judge_urls(read_table(spark, data_dir, "pages"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edit of it, with their likeness."""
    return edited_fingerprints(read_documents(spark, data_dir))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data_report(read_documents(spark, data_dir))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, scanned once per distinct text."""
    return secret_report(read_documents(spark, data_dir))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from the labelled ones."""
    docs = read_documents(spark, data_dir)
    return score_toxicity(docs, learn_lexicon(docs, read_table(spark, data_dir, "labels")))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A place in a training sequence for every piece of every document."""
    return pack(read_documents(spark, data_dir))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in an order that mixes the sources by weight."""
    mixed = mix_sources(read_documents(spark, data_dir).select("doc_id", "source"))
    return mixed.select("row.doc_id", "row.source", "block", "release", "deadline", "slot", "position")


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding's near duplicates, counted and grouped."""
    return near_vectors(read_table(spark, data_dir, "embeddings"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles agree to 90 per cent or more."""
    return join_similar(read_documents(spark, data_dir), width=3, percent=90)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's record after writing all pages to web archives and reading them back."""
    return archive_round_trip(read_table(spark, data_dir, "pages"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return mark_copies(read_documents(spark, data_dir))


def aligned_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers cover each other in every document."""
    return align_tokenizers(read_documents(spark, data_dir))
