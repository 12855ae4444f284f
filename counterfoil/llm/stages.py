"""Pipeline stages that turn raw documents into packed training sequences, with production settings.

Each stage takes the Spark session, the previous stage's output and the corpus directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from counterfoil.llm import mixing, settings
from counterfoil.llm.jaccard import drop_near_duplicates
from counterfoil.llm.packing import pack_pieces
from counterfoil.llm.repeats import deduplicate_substrings
from counterfoil.llm.settings import TOXICITY_SPLIT, read_table
from counterfoil.llm.tokens import tokenize_documents, tokenizer_file
from counterfoil.llm.toxicity import score_toxicity, drop_toxic_documents


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents classified as toxic based on the corpus's labelled examples."""
    labels = TOXICITY_SPLIT.training_labels(spark, data_dir)
    scores = score_toxicity(
        docs, labels, labelled=read_table(spark, data_dir, "documents")
    )
    return drop_toxic_documents(docs, scores, settings.SCORE_THRESHOLD)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (five-word shingles, Jaccard threshold 0.8)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove duplicate passages and drop documents that become empty as a result."""
    return deduplicate_substrings(docs, settings.MIN_REPEAT_BYTES)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample documents by source weight, returning one row each time a document is sampled."""
    sizes = mixing.document_sizes(docs)
    return mixing.join_sampled_documents(
        docs, mixing.sample_mixture(sizes, mix_targets(sizes))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence."""
    return pack_pieces(checksummed_pieces(docs), settings.SEQUENCE_TOKENS)


def mix_targets(sizes: DataFrame) -> DataFrame:
    """Compute the target number of words to sample from each source."""
    weights = mixing.assign_weights_round_robin(sizes, settings.SOURCE_WEIGHTS)
    return mixing.source_targets(
        sizes, weights, settings.MIX_SIZE_RATIO, settings.MAX_EPOCHS
    )


def checksummed_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents into chunks that fit a sequence, each with a CRC-32 of its token ids."""
    vocab_path = tokenizer_file(settings.VOCABULARY_FILE)
    chunks = tokenize_documents(
        docs, vocab_path, settings.SEQUENCE_TOKENS, settings.EOS_TOKEN_ID
    )
    return chunks.withColumn("ids_crc32", F.crc32("ids"))
