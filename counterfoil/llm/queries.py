"""Queries that run each corpus operator on a full table, called as `query(spark, data_dir)`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from counterfoil.llm import licenses, mixing, settings
from counterfoil.llm.embedding_dedup import cluster_embeddings
from counterfoil.llm.extraction import extract_main_text
from counterfoil.llm.jaccard import jaccard_classes
from counterfoil.llm.neighbours import nearest_neighbours
from counterfoil.llm.packing import pack_pieces
from counterfoil.llm.quality import fit_quality_model
from counterfoil.llm.repeats import remove_repeats
from counterfoil.llm.settings import (
    QUALITY_SPLIT,
    TOXICITY_SPLIT,
    LabelSplit,
    read_table,
)
from counterfoil.llm.stages import checksummed_pieces, mix_targets
from counterfoil.llm.toxicity import score_toxicity

# DuckDB reference query for the `license_scan` columns that depend only on license names.
LICENSE_NAMES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts
), phrases AS (
    SELECT doc_id, place, CASE word || ' ' || lead(word) OVER along
        WHEN 'mit license' THEN 'mit'
        WHEN 'apache license' THEN 'apache'
        WHEN 'general public' THEN if(lead(word, 2) OVER along = 'license', 'gpl', NULL)
    END AS label
    FROM numbered
    WINDOW along AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY label IS NOT NULL
)
SELECT doc_id, n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN phrases USING (doc_id)
GROUP BY doc_id, n_words
"""


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base license name positions, detected licenses and max coverage."""

    def format_labels(spans: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(spans["label"])), ",")

    templates = licenses.NAME_TEMPLATES + licenses.NOTICE_TEMPLATES
    scanned = licenses.scan_licenses(
        read_table(spark, data_dir, "documents"), templates
    )
    base_spans = F.filter(
        "spans", lambda span: span["template"] < len(licenses.NAME_TEMPLATES)
    )
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(base_spans).cast("long").alias("n_base"),
        F.array_min(base_spans["first_word"]).alias("first_word"),
        F.array_max(base_spans["first_word"]).alias("last_word"),
        format_labels(base_spans).alias("base_labels"),
        format_labels(F.col("spans")).alias("labels"),
        F.zeroifnull(F.array_max("spans.coverage")).alias("score"),
    )


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each web page."""
    articles = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return articles.select("page_id", "url", "text", n_chars, "path", "by_consensus")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into as few training sequences as possible and return their positions."""
    chunks = checksummed_pieces(read_table(spark, data_dir, "documents"))
    return pack_pieces(chunks.drop("ids"), settings.SEQUENCE_TOKENS)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is high quality."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_quality_model(documents, QUALITY_SPLIT.training_labels(spark, data_dir))
    return _select_predictions(model.score(documents), QUALITY_SPLIT)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of every fiftieth embedding."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings, embeddings.where("vec_id % 50 = 0"), k=5)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count the weighted mix samples per document, with its source's target."""
    sizes = mixing.document_sizes(read_table(spark, data_dir, "documents"))
    targets = mix_targets(sizes)
    sampled_sizes = (
        mixing.sample_mixture(sizes, targets)
        .groupBy("doc_id")
        .agg(F.sum("size").alias("taken"))
    )
    sizes_with_targets = mixing.with_targets(sizes, targets)
    return sizes_with_targets.join(sampled_sizes, "doc_id", "left").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        F.zeroifnull("taken").alias("taken"),
        "source",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings within each label and flag one to keep per cluster."""
    clusters = cluster_embeddings(
        read_table(spark, data_dir, "embeddings"), threshold=0.93
    )
    return clusters.withColumn("kept", F.expr("vec_id = component_id"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and its nearest labelled example."""
    documents = read_table(spark, data_dir, "documents")
    scores = score_toxicity(documents, TOXICITY_SPLIT.training_labels(spark, data_dir))
    return _select_predictions(
        scores, TOXICITY_SPLIT, F.get("evidence.doc_id", 0).alias("nearest_example")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate byte count and a SHA-256 digest of the remaining bytes."""
    deduplicated = remove_repeats(
        read_table(spark, data_dir, "documents"), settings.MIN_REPEAT_BYTES
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and a Jaccard threshold of 0.85."""
    documents = read_table(spark, data_dir, "documents")
    clusters = jaccard_classes(documents, shingle_words=4, threshold=0.85)
    return clusters.select("doc_id", "n_shingles", "component_id", "n_links")


def _select_predictions(
    scores: DataFrame, split: LabelSplit, *extra_columns: Column
) -> DataFrame:
    predicted = (
        (F.col("score") >= settings.SCORE_THRESHOLD).cast("int").alias("predicted")
    )
    return scores.select(
        "doc_id", split.held_out().alias("held_out"), "score", predicted, *extra_columns
    )
