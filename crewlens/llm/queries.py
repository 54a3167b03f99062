"""Queries that run each operator with its production settings on a full table in `data_dir`.

Vocabulary files are resolved in `tokenizer_dir`, which defaults to the `TOKENIZER_DIR`
environment variable.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewlens.llm.corpus import assign_fold, read_corpus_table
from crewlens.llm.decontamination import flag_contaminated
from crewlens.llm.html_text import extract_main_text
from crewlens.llm.language import LanguageProfiles
from crewlens.llm.lm_scoring import LatticeModel
from crewlens.llm.near_duplicates import assign_duplicate_classes
from crewlens.llm.packing import pack_in_order, with_checksums
from crewlens.llm.quality import QualityFilter
from crewlens.llm.token_counts import count_tokens
from crewlens.llm.token_matrices import read_segments, write_token_matrices
from crewlens.llm.tokenizer import resolve_tokenizer_path
from crewlens.llm.url_templates import ALLOW, BLOCK, UrlRule, filter_urls, is_junk_page
from crewlens.sources.scratch import scratch_folder

WORD_BPE, WORD_BPE_END_ID = "word_bpe_49k.json", 1
BYTE_BPE = "byte_bpe_50k.json"
BYTE_BPE_END_ID = 50256
SUBWORD_MODEL_FILE = "piece_bpe_32k.model"
TOKEN_LIMIT = 1024
URL_RULES = (
    UrlRule(BLOCK, "net"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into sequences of at most 2,048 tokens and return each segment's position."""
    docs = read_corpus_table(spark, data_dir, "documents")
    segments = pack_in_order(
        docs, resolve_tokenizer_path(WORD_BPE, tokenizer_dir), WORD_BPE_END_ID
    )
    return with_checksums(segments).drop("ids")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each URL by rule, falling back to its template's junk page rate."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return filter_urls(pages, is_junk_page(F.col("html")), URL_RULES)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage and report the match position."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return flag_contaminated(docs, read_corpus_table(spark, data_dir, "benchmark"))


def token_matrices(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents as token matrices of width 2,048 and read every segment back."""
    docs = read_corpus_table(spark, data_dir, "documents")
    output_dir = scratch_folder(spark)
    tokenizer_path = resolve_tokenizer_path(BYTE_BPE, tokenizer_dir)
    write_token_matrices(
        docs, output_dir, tokenizer_path, end_id=BYTE_BPE_END_ID, pad_id=BYTE_BPE_END_ID
    )
    return read_segments(spark, output_dir)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def lattice_scores(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute each document's log10 probability under a model fitted on a 90% training split."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = assign_fold(10) == 0
    model = LatticeModel.fit(
        docs.filter(~held_out),
        resolve_tokenizer_path(SUBWORD_MODEL_FILE, tokenizer_dir),
    )
    scores = model.score(docs)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign near-duplicate classes using five-word shingles and a 0.8 similarity threshold."""
    return assign_duplicate_classes(read_corpus_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes its language's calibrated thresholds."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return QualityFilter.calibrate(
        docs, read_corpus_table(spark, data_dir, "labels")
    ).judge(docs)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language using profiles fitted on a 75% training split."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = assign_fold(4) == 2
    predictions = LanguageProfiles.fit(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), *predictions.columns[1:]
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag documents over 1,024 tokens."""
    docs = read_corpus_table(spark, data_dir, "documents")
    counts = count_tokens(docs, resolve_tokenizer_path(BYTE_BPE, tokenizer_dir))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
