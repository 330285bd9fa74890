"""Convert raw documents into training token files: filter, deduplicate, decontaminate, mix and pack.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables, and processes the
full output of the previous stage. All but the last return rows of ``docs`` unchanged, including extra columns. The
handling of nulls, empty texts, ties and duplicate rows is documented by the operator that each stage calls. Empty
input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.llm.decontamination import ContainmentSearch
from shoptrail.llm.exports import export_tokens
from shoptrail.llm.mixing import TemperatureMix
from shoptrail.llm.quality_rules import QualityRules
from shoptrail.llm.simhash import SimHash
from shoptrail.llm.tables import read_corpus_table
from shoptrail.sources.scratch import get_work_folder, materialize

# Upsampling would reintroduce duplicates, so balance the sources by downsampling to 90% of the tokens.
DEFAULT_MIX = TemperatureMix(max_epochs=1.0, budget_share=0.9)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules for their language and source."""
    return QualityRules().keep(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each group of SimHash near-duplicates."""
    return SimHash(shingle_words=4, max_distance=4).keep_one(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that contain an item from the ``benchmark`` table."""
    return ContainmentSearch().keep_clean(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the temperature-scaled source weights."""
    return DEFAULT_MIX.resample(docs)


def write_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token IDs to ``spark.shoptrail.tokens.target`` or a new shared folder, and return the export summary."""
    return export_tokens(
        docs,
        get_work_folder(spark, spark.conf.get("spark.shoptrail.tokens.target", None)),
    )


STAGES = [
    ("quality_rules", drop_low_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("token_output", write_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
