"""End-to-end jobs on a stored corpus. Each is also a subcommand of ``python -m shoptrail.llm``.

A job takes ``(spark, source)``, where the source is a directory of Parquet tables, plus keyword options. Jobs that
write files take a ``target`` directory, which defaults to a new directory under ``spark.checkpoint.dir``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, expr

from shoptrail.llm.chat_trees import ChatTreePacker
from shoptrail.llm.classifier import NaiveBayesSvm
from shoptrail.llm.decontamination import ContainmentSearch
from shoptrail.llm.exports import export_chat_trees, export_pages, export_tokens
from shoptrail.llm.host_reputation import UrlFilter, label_by_content
from shoptrail.llm.language_model import DeletedInterpolation
from shoptrail.llm.mixing import TemperatureMix
from shoptrail.llm.quality_rules import QualityRules
from shoptrail.llm.simhash import SimHash
from shoptrail.llm.tables import read_corpus_table
from shoptrail.sources.scratch import get_work_folder


def language_model_scores(
    spark: SparkSession,
    source: str,
    *,
    model: DeletedInterpolation = DeletedInterpolation(),
) -> DataFrame:
    """Train an interpolated trigram model on 6/7 of the documents and score all documents with it."""
    return model.score(
        read_corpus_table(spark, source, "documents"), ~_is_held_out(one_in=7)
    ).scores


def near_duplicate_groups(
    spark: SparkSession, source: str, *, simhash: SimHash = SimHash()
) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = simhash.groups(read_corpus_table(spark, source, "documents"))
    return groups.withColumn(
        "fingerprint", expr("lpad(lower(hex(fingerprint)), 16, '0')")
    )


def quality_verdicts(
    spark: SparkSession, source: str, *, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute each document's text metrics and check them against the thresholds for its language and source."""
    results = rules.judge(read_corpus_table(spark, source, "documents"))
    return results.withColumn("broken_rules", array_join("broken_rules", ","))


def token_export(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    tokenizer: str | None = None,
    end_id: int = 0,
) -> DataFrame:
    """Export token ids to seekable files and return a per-document report built from those files."""
    return export_tokens(
        read_corpus_table(spark, source, "documents"),
        get_work_folder(spark, target),
        tokenizer,
        end_id,
    )


def benchmark_leaks(
    spark: SparkSession, source: str, *, search: ContainmentSearch = ContainmentSearch()
) -> DataFrame:
    """Check each document for benchmark contamination and list the benchmark items it contains."""
    docs, items = (
        read_corpus_table(spark, source, table) for table in ("documents", "benchmark")
    )
    return search.report(docs, items).withColumn(
        "item_ids", array_join("item_ids", ",")
    )


def url_verdicts(
    spark: SparkSession,
    source: str,
    *,
    allow: Sequence[str] = ("org/", "com/fr/"),
    block: Sequence[str] = ("example.org/es/", "example.org/en/1", "com/de/"),
    min_reputation: float = UrlFilter.min_reputation,
) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to host reputation (the host's share of prose content)."""
    pages = read_corpus_table(spark, source, "pages")
    rules = dict.fromkeys(allow, "allow") | dict.fromkeys(block, "block")
    return UrlFilter(rules, min_reputation).judge(pages, label_by_content(pages))


def quality_predictions(
    spark: SparkSession,
    source: str,
    *,
    learner: NaiveBayesSvm = NaiveBayesSvm(),
    threshold: float = 0.7,
) -> DataFrame:
    """Train a quality classifier on 3/4 of the documents and score all documents using only their text."""
    docs, labels = (
        read_corpus_table(spark, source, table) for table in ("documents", "labels")
    )
    held_out = _is_held_out(one_in=4)
    classifier = learner.fit(
        docs, labels.where(~held_out).selectExpr("doc_id", "quality AS label")
    )
    predicted = (col("score") >= threshold).cast("int")
    return classifier.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def warc_export(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Export pages to seekable WARC bundles and return a per-page report built from those bundles."""
    return export_pages(
        read_corpus_table(spark, source, "pages"),
        get_work_folder(spark, target),
        min_revisit_bytes,
    )


def chat_export(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    packing: ChatTreePacker = ChatTreePacker(),
) -> DataFrame:
    """Export conversations as tokenized prefix trees and return a per-conversation report built from those trees."""
    return export_chat_trees(
        read_corpus_table(spark, source, "conversations"),
        get_work_folder(spark, target),
        packing,
    )


def mixing_schedule(
    spark: SparkSession, source: str, *, mix: TemperatureMix = TemperatureMix()
) -> DataFrame:
    """Return a training schedule of documents, with sources rebalanced by temperature sampling."""
    return mix.schedule(read_corpus_table(spark, source, "documents"))


def _is_held_out(one_in: int) -> Column:
    """Return a predicate for the held-out fold. It uses CRC32 so that other systems can reproduce the split."""
    return (crc32(col("doc_id").cast("string")) % one_in).eqNullSafe(2)
