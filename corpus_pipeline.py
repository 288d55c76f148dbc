"""Convert raw documents to token IDs: filter, deduplicate, remove repeated passages, mix sources and tokenize.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the corpus tables. All
stages except the last return the same columns as ``documents``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import queries
from ledgerflow.llm.bpe import BpeTokenizer
from ledgerflow.llm.frames import ROW_COLUMN, stored, unpack_rows
from ledgerflow.llm.mixing import mix_sources
from ledgerflow.llm.quality import drop_low_quality, learn_quality_rules
from ledgerflow.llm.simhash import drop_near_duplicates
from ledgerflow.llm.substring_dedup import remove_repeated_passages
from ledgerflow.llm.vocabulary import resolve_tokenizer_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed quality rules or those learned from labels. Null text counts as too short."""
    return drop_low_quality(
        docs, learn_quality_rules(docs, queries.read_table(spark, sf_dir, "labels"))
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the lowest ID. Documents with no words form a single group."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages and drop documents left empty as a result. Other documents are unchanged."""
    packed = docs.select("doc_id", "text", F.struct("*").alias(ROW_COLUMN))
    deduplicated = remove_repeated_passages(packed, queries.PASSAGE_WORDS)
    is_unchanged = F.col("n_removed") == 0
    length = F.when(is_unchanged, F.col(ROW_COLUMN)["n_chars"]).otherwise(
        F.length("text")
    )
    remaining = deduplicated.filter(
        is_unchanged | (F.col("n_removed") < F.col("n_words"))
    )
    return unpack_rows(remaining, {"text": F.col("text"), "n_chars": length})


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample rows so that each source, including null, reaches its target share of words."""
    return mix_sources(docs, queries.MIX_CONFIG)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and add digests of the IDs and decoded text. Null text has no IDs."""
    tokenizer = BpeTokenizer(spark, resolve_tokenizer_path(queries.TOKENIZER_FILE))
    return queries.with_token_digests(tokenizer.encode(docs, decode=True))


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
