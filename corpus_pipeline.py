"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. The
four filter stages return rows of `docs` unchanged, preserving extra columns regardless of name.
`sf_dir` holds the auxiliary tables `labels` and `benchmark`. Empty input yields empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from crewlens.llm.corpus import read_corpus_table
from crewlens.llm.decontamination import drop_contaminated
from crewlens.llm.language import LanguageProfiles
from crewlens.llm.near_duplicates import drop_near_duplicates
from crewlens.llm.packing import pack_in_order, with_checksums
from crewlens.llm.quality import QualityFilter
from crewlens.llm.queries import WORD_BPE, WORD_BPE_END_ID
from crewlens.llm.tokenizer import resolve_tokenizer_path
from crewlens.sources.scratch import materialize


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, contain no letters, or match none of the corpus's languages.

    Language profiles are fitted on rows that have a `lang`. If there are none, all rows are kept.
    """
    return LanguageProfiles.fit(docs).keep_identified(docs)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, short or repetitive, or that fail a certified quality threshold."""
    labels = read_corpus_table(spark, sf_dir, "labels")
    return QualityFilter.calibrate(docs, labels).keep_good(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a benchmark passage. Rows with null text are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences of at most 2,048 tokens and return the chunks with their ids."""
    return with_checksums(
        pack_in_order(docs, resolve_tokenizer_path(WORD_BPE), WORD_BPE_END_ID)
    )


STAGES = [
    ("language_id", identify_language),
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
