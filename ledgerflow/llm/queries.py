"""Predefined corpus queries. Each takes a SparkSession and a directory of tables stored as ``<name>.parquet``.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``embeddings`` (vec_id, embedding, label) and ``pages`` (page_id, url, html).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import quality
from ledgerflow.llm.bpe import BpeTokenizer
from ledgerflow.llm.embedding_dedup import cluster_embeddings
from ledgerflow.llm.expressions import assign_fold, extract_words
from ledgerflow.llm.language_models import PpmModel, UnigramModel, score_documents
from ledgerflow.llm.main_text import extract_main_text
from ledgerflow.llm.mixing import MixConfig, cycling_weights, plan_mix
from ledgerflow.llm.simhash import cluster_by_simhash
from ledgerflow.llm.substring_dedup import remove_repeated_passages
from ledgerflow.llm.token_files import read_token_files, write_token_files
from ledgerflow.llm.toxicity import learn_lexicon, score_toxicity
from ledgerflow.llm.vocabulary import resolve_tokenizer_path
from ledgerflow.sources.scratch import new_scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
MIN_COSINE = 0.98
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 3
PASSAGE_WORDS = 35
MIX_CONFIG = MixConfig(cycling_weights([1, 2, 3]), share=1.0, max_epochs=3)


def read_table(
    spark: SparkSession, data_dir: str, name: str, *columns: str
) -> DataFrame:
    """Read the given columns of a table, or all columns if none are given."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet").select(*columns or "*")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each label's vectors at a cosine similarity of 0.98 or more, and keep one per cluster."""
    return cluster_embeddings(
        read_table(spark, data_dir, "embeddings"), MIN_COSINE, label="label"
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as range-coded token files, read them back, and return each one's offset and checksum."""
    path = new_scratch_path(spark, "token-files")
    write_token_files(
        read_table(spark, data_dir, "documents"),
        path,
        resolve_tokenizer_path(TOKENIZER_FILE),
        EOS_TOKEN_ID,
    )
    tokens_df = read_token_files(spark, path, packed=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document against the base rules and the rules learned from the quality labels."""
    documents = _read_texts(spark, data_dir)
    rules = quality.learn_quality_rules(
        documents, read_table(spark, data_dir, "labels")
    )
    return quality.evaluate_quality(documents, rules).drop("text")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages of 35 words or more, and return a digest of each document's remaining words."""
    deduplicated_df = remove_repeated_passages(
        _read_texts(spark, data_dir), PASSAGE_WORDS
    )
    digest = F.sha2(F.concat_ws(" ", extract_words("text")), 256)
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose SimHash fingerprints differ in at most three bits."""
    clusters_df = cluster_by_simhash(
        _read_texts(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return clusters_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and return digests of its token ids and decoded text."""
    encoded_df = BpeTokenizer(spark, resolve_tokenizer_path(TOKENIZER_FILE)).encode(
        _read_texts(spark, data_dir), decode=True
    )
    return with_token_digests(encoded_df).drop("ids")


def with_token_digests(encoded_df: DataFrame) -> DataFrame:
    """Select ``doc_id``, the token count, SHA-256 digests of ``ids`` and ``decoded``, and the token ids."""
    return encoded_df.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text from every web page."""
    return extract_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn a lexicon from four fifths of the toxicity labels, and score every document with it."""
    documents = _read_texts(spark, data_dir)
    held_out = assign_fold("doc_id", 5) == 0
    lexicon = learn_lexicon(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(documents, lexicon).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a byte-level PPM model and a unigram baseline on six of seven folds, and score every document."""
    documents = _read_texts(spark, data_dir)
    held_out = assign_fold("doc_id", 7) == 2
    baseline = UnigramModel.train(documents.filter(~held_out))
    model = PpmModel.train(documents.filter(~held_out))
    return score_documents(documents, baseline, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(baseline.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "n_bytes",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources with weights cycling through 1, 2 and 3, and return how many words each document contributes."""
    return plan_mix(read_table(spark, data_dir, "documents"), MIX_CONFIG)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents", "doc_id", "text")
