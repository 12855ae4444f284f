"""Exact Jaccard similarity self-join on word shingles using a token-group matrix.

Similar documents are partitioned into groups of bounded size, and each group stores the union of
its tokens (shingle hashes). A document's overlap with that union is an upper bound on its overlap
with any member, so members are compared only with documents that could reach the threshold (Li, Yu
and Koudas, 2021). The matrix rows for a document's rarest tokens identify its candidate groups.
"""

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from counterfoil.llm.components import (
    EDGE_SUMMARY_SCHEMA,
    clusters_from_summaries,
    summarize_edges,
)
from counterfoil.llm.frames import (
    CheckpointFn,
    explode_partitions,
    hash_partition,
    partition_count,
    select_texts,
    text_variant_hash,
    workspace,
)
from counterfoil.llm.hashing import (
    ASCII_LOWER,
    ngram_hashes,
    translate_bytes,
    word_hashes,
)
from counterfoil.llm.ragged import Ragged, find_sorted, groups, split_batches_by_size
from counterfoil.operators.joins import join_dimension
from counterfoil.sources.files import materialize

# Tokens with a document frequency up to this value are treated as equally rare.
_RARE_TOKEN_THRESHOLD = 8

# Minimum load per document, in tokens. This bounds the number of members in a group.
_MIN_LOAD = 256

# Approximate token count of a query batch, as a multiple of the group size.
_GROUPS_PER_BATCH = 4

_SLAB_TOKENS = 4096
_UNION, _QUERY, _MEMBER = range(3)
_TEXT_KEY = ["doc_id", "variant"]
_PROBE_KEY = ["family", "part", "batch"]


@dataclass(frozen=True)
class _JaccardSimilarity:
    """Jaccard similarity on shingles of `words` words. Sets match at or above `threshold`."""

    words: int
    threshold: Fraction

    def token_sets(self, texts: pa.Array) -> Ragged:
        words = word_hashes(translate_bytes(Ragged.of_bytes(texts), ASCII_LOWER))
        shingles = ngram_hashes(words, self.words)
        return shingles.with_values(shingles.values.view(np.int64)).distinct()

    def slack(self, size: str) -> Column:
        """Return the maximum number of a set's tokens that can be missing from a matching set."""
        max_distance = 1 - self.threshold
        return F.expr(
            f"CAST({size} * {max_distance.numerator}L DIV {max_distance.denominator} AS INT)"
        )

    def reached(self, overlap: np.ndarray, union_size: np.ndarray) -> np.ndarray:
        return (
            overlap * self.threshold.denominator
            >= union_size * self.threshold.numerator
        )


def jaccard_classes(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    group_tokens: int = 2**17,
    count_links: bool = True,
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with too few words produces one
    shingle; a text with no words produces none and never matches. Shingles are compared by 64-bit
    hash. Rows that share an id are treated as one document, using the text with the most shingles.

    Returns one row per id: `doc_id`, `n_shingles`, `n_links` (the number of other documents it
    matches directly) and `component_id` (the smallest id in its connected component).

    Args:
        group_tokens: Target total token count of a group's members. Does not affect the result.
        count_links: Whether to return `n_links`. Counting compares all pairs of distinct texts in
            a near-duplicate cluster. Without it, the cost of such a cluster is linear in its size.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be positive, and threshold above 0 and at most 1"
        )
    similarity = _JaccardSimilarity(
        shingle_words, Fraction(threshold).limit_denominator(10**6)
    )
    texts = select_texts(documents, text_variant_hash())
    with workspace(documents.sparkSession, "jaccard") as save:
        doc_digests, sets, candidates = _deduplicate_sets(texts, similarity, save)
        candidate_texts = texts.join(candidates, _TEXT_KEY).dropDuplicates(_TEXT_KEY)
        tokenize = partial(_tokenize, similarity=similarity)
        tokens = candidate_texts.mapInArrow(
            tokenize, "doc_id long, copies long, tokens array<long>"
        )
        tokens = save(tokens)
        routes = _route_to_families(tokens, similarity, save)
        compare = partial(
            _compute_edge_summaries, tokens, similarity, group_tokens, save
        )
        if count_links:
            summaries = compare(routes)
        else:
            summaries = _connectivity_summaries(routes, compare, group_tokens, save)
        clusters = clusters_from_summaries(summaries, save).withColumnRenamed(
            "id", "doc_id"
        )

        set_clusters = sets.join(clusters, "doc_id", "left").selectExpr(
            "digest",
            "coalesce(n_links, 0) + copies - 1 AS n_links",
            "coalesce(component_id, doc_id) AS component_id",
        )
        result = doc_digests.join(save(set_clusters), "digest", "left").selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(component_id, doc_id) AS component_id",
        )
        return materialize(
            result if count_links else result.drop("n_links"), "jaccard-classes"
        )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row per `jaccard_classes` cluster: the smallest id, with its longest text."""
    clusters = jaccard_classes(documents, shingle_words, threshold, count_links=False)
    df = documents.select(F.col("doc_id").cast("long"), F.struct("*").alias("row"))
    canonical = df.join(clusters.where("doc_id = component_id"), "doc_id", "left_semi")
    window = Window.partitionBy("doc_id").orderBy(
        F.octet_length("row.text").desc(), "row.text"
    )
    return (
        canonical.withColumn("place", F.row_number().over(window))
        .where("place = 1")
        .select("row.*")
    )


def _deduplicate_sets(
    texts: DataFrame, similarity: _JaccardSimilarity, save: CheckpointFn
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each document's set digest, each set's first document, and the candidate sets."""
    with workspace(texts.sparkSession, "sketches") as save_sketches:
        sketches = texts.mapInArrow(
            partial(_sketch, similarity=similarity),
            "doc_id long, variant int, n_shingles long, digest binary, probe array<long>",
        )
        sketches = save_sketches(sketches)
        largest_set = F.max(F.struct("n_shingles", "digest", "variant")).alias("set")
        doc_digests = save(
            sketches.groupBy("doc_id").agg(largest_set).select("doc_id", "set.*")
        )
        sets = doc_digests.where("n_shingles > 0").groupBy("digest", "n_shingles")
        sets = sets.agg(
            F.min(F.struct(*_TEXT_KEY)).alias("first"), F.count("*").alias("copies")
        )
        sets = save(sets.select("first.*", "digest", "n_shingles", "copies"))
        return (
            doc_digests,
            sets,
            save(_filter_candidate_sets(sets, sketches, similarity)),
        )


def _filter_candidate_sets(
    sets: DataFrame, sketches: DataFrame, similarity: _JaccardSimilarity
) -> DataFrame:
    """Filter out sets that cannot match because too many of their tokens occur in no other set.

    Each sketch lists all of its set's tokens in the same hash range, so a token unique to one
    sketch is unique in the corpus. This prunes most sets far more cheaply than a full token count.
    """
    probes = sketches.join(sets, _TEXT_KEY, "left_semi")
    token_docs = probes.select("doc_id", F.explode("probe").alias("token")).groupBy(
        "token"
    )
    token_docs = token_docs.agg(
        F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last")
    )
    unique_counts = token_docs.where("doc_id = last").groupBy("doc_id").count()
    sets_with_counts = sets.join(unique_counts, "doc_id", "left").fillna(0, "count")
    candidates = sets_with_counts.where(
        F.col("count") <= similarity.slack("n_shingles")
    )
    return candidates.select("doc_id", "variant", "copies")


def _route_to_families(
    sets: DataFrame, similarity: _JaccardSimilarity, save: CheckpointFn
) -> DataFrame:
    """Return one row per set and family that may contain a match for it.

    A set's `family` is its blocking key: its most frequent prefix token, which nearly all copies of
    a text share. `at_home` marks membership, and `asks` marks a query to compare with all members.
    For two sets in different families, the one with the less frequent key is the query.
    """
    prefixes = save(_prefix_tokens(sets, similarity, save))
    token_counts = save(prefixes.groupBy("token").count().where("count > 1"))
    shared_prefixes = prefixes.join(token_counts, "token").groupBy("doc_id", "load")
    blocking_key = F.max(F.struct("count", "token")).alias("home")
    assignments = save(
        shared_prefixes.agg(blocking_key, F.collect_list("token").alias("prefix"))
    )
    assignments = assignments.withColumn("token", F.explode("prefix"))

    matrix = save(assignments.select("token", F.col("home").alias("host")).distinct())
    routes = assignments.join(matrix, "token").where("home <= host")
    routes = routes.selectExpr(
        "doc_id", "load", "host.token AS family", "home = host AS at_home"
    )
    return save(routes.distinct()).withColumn("asks", F.lit(True))


def _connectivity_summaries(
    routes: DataFrame,
    compare: Callable[[DataFrame], DataFrame],
    group_tokens: int,
    save: CheckpointFn,
) -> DataFrame:
    """Return summaries that preserve the clusters of `compare(routes)`, but not its link counts.

    Each skewed family is first hashed into group-sized buckets with two different salts, which
    connects a dense cluster at linear cost. All of its pairs are then compared, except those within
    its largest cluster.
    """
    n_buckets = partition_count(F.sum("load"), group_tokens).alias("slices")
    families = routes.where("at_home").groupBy("family").agg(n_buckets)
    skewed_families = save(families.where(F.col("slices") > _GROUPS_PER_BATCH))
    if skewed_families.isEmpty():
        return compare(routes)

    routes = join_dimension(routes, skewed_families, ["family"])
    salted = routes.withColumn(
        "deal", F.expr("explode(IF(slices IS NULL, array(0), array(0, 1)))")
    )
    bucket_key = F.xxhash64(
        "family", "deal", F.pmod(F.xxhash64("doc_id", "deal"), "slices")
    )
    clusters = clusters_from_summaries(
        compare(salted.withColumn("family", bucket_key)), save
    )
    clusters = save(clusters.withColumnRenamed("component_id", "root"))
    remaining_routes = _prune_intra_cluster_routes(
        routes.where("slices IS NOT NULL"), clusters, save
    )
    return compare(remaining_routes).unionByName(clusters)


def _prune_intra_cluster_routes(
    routes: DataFrame, clusters: DataFrame, save: CheckpointFn
) -> DataFrame:
    """Prune the pairs within each family's largest known cluster, keeping all other pairs.

    Members of that cluster move to a new family, queried only by non-members outside the cluster.
    They still query the original family, so they are compared with its remaining members.
    """
    clustered = routes.join(
        clusters.selectExpr("id AS doc_id", "root"), "doc_id", "left"
    )
    clustered = save(clustered.withColumn("root", F.coalesce("root", "doc_id")))
    loads = clustered.groupBy("family", "root").agg(F.sum("load").alias("load"))
    largest = loads.groupBy("family").agg(
        F.max(F.struct("load", "root"))["root"].alias("largest")
    )
    clustered = join_dimension(clustered, save(largest), ["family"])

    is_member = F.col("at_home")
    in_largest = F.col("root") == F.col("largest")
    rerouted = clustered.where(is_member == in_largest)
    rerouted = rerouted.withColumns(
        {"family": F.xxhash64("family"), "asks": ~in_largest}
    )
    return clustered.withColumn("at_home", is_member & ~in_largest).unionByName(
        rerouted
    )


def _compute_edge_summaries(
    sets: DataFrame,
    similarity: _JaccardSimilarity,
    group_tokens: int,
    save: CheckpointFn,
    routes: DataFrame,
) -> DataFrame:
    """Co-locate each group's token union, members and queries, then summarise the matching pairs."""
    df = save(_visits(routes, group_tokens, save)).join(sets, "doc_id")
    union = F.sort_array(F.array_distinct(F.flatten(F.collect_list("tokens")))).alias(
        "tokens"
    )
    unions = df.where(F.col("role") == _MEMBER).groupBy(*_PROBE_KEY).agg(union)
    df = df.unionByName(
        unions.withColumn("role", F.lit(_UNION)), allowMissingColumns=True
    )
    ordered = df.repartition(*_PROBE_KEY).sortWithinPartitions(*_PROBE_KEY, "role")
    return ordered.mapInArrow(
        partial(_probe_groups, similarity=similarity), EDGE_SUMMARY_SCHEMA
    )


def _visits(routes: DataFrame, group_tokens: int, save: CheckpointFn) -> DataFrame:
    """Assign each set to one group as a member, and to other candidate groups as a query.

    Families are split into groups, and their queries into batches, based on size. For two members,
    the one in the earlier group is the query. Families with no members or no queries are skipped.
    """
    loads = (
        F.sum(F.when(F.col(flag), F.col("load"))).alias(flag)
        for flag in ("at_home", "asks")
    )
    families = routes.groupBy("family").agg(*loads).dropna()
    families = families.select(
        "family",
        partition_count(F.col("at_home"), group_tokens).alias("parts"),
        partition_count(F.col("asks"), _GROUPS_PER_BATCH * group_tokens).alias(
            "batches"
        ),
    )
    target_partitions = F.expr(
        "sequence(IF(at_home, own_part, 0), IF(asks, parts - 1, own_part))"
    )
    is_member = F.expr("at_home AND part = own_part")
    batches = F.when(is_member, F.expr("sequence(0L, batches - 1)"))
    return (
        routes.join(save(families), "family")
        .withColumn("own_part", hash_partition("doc_id", "parts"))
        .withColumn("part", F.explode(target_partitions))
        .withColumn(
            "batch",
            F.explode(batches.otherwise(F.array(hash_partition("doc_id", "batches")))),
        )
        .select(
            "doc_id",
            *_PROBE_KEY,
            F.when(is_member, _MEMBER).otherwise(_QUERY).alias("role"),
        )
    )


def _prefix_tokens(
    sets: DataFrame, similarity: _JaccardSimilarity, save: CheckpointFn
) -> DataFrame:
    """Return each set's `slack + 1` rarest tokens. Matching sets share at least one of these."""
    tokens = sets.select("doc_id", F.explode("tokens").alias("token"))
    frequent = save(
        tokens.groupBy("token").count().where(F.col("count") > _RARE_TOKEN_THRESHOLD)
    )
    by_count = F.sort_array(F.collect_list(F.struct("count", "token")))
    common = (
        tokens.join(frequent, "token")
        .groupBy("doc_id")
        .agg(by_count["token"].alias("common"))
    )
    common_tokens = F.coalesce("common", F.array())
    rarest_first = F.concat(
        F.sort_array(F.array_except("tokens", common_tokens)), common_tokens
    )
    prefixes = sets.join(common, "doc_id", "left").select(
        "doc_id",
        F.greatest(F.size("tokens"), F.lit(_MIN_LOAD)).alias("load"),
        F.slice(rarest_first, 1, similarity.slack("size(tokens)") + 1).alias("prefix"),
    )
    return prefixes.select("doc_id", "load", F.explode_outer("prefix").alias("token"))


def _sketch(
    batches: Iterator[pa.RecordBatch], similarity: _JaccardSimilarity
) -> Iterator[pa.RecordBatch]:
    """Replace each text with its set's size, digest and tokens in the sampled hash range."""
    sample_fraction = min((1 - similarity.threshold) * Fraction(3, 2), 1)
    max_hash = int(sample_fraction * (2**64 - 1)) - 2**63
    for batch in split_batches_by_size(batches, "text"):
        sets = similarity.token_sets(batch["text"])
        digests = [hashlib.blake2b(tokens, digest_size=16).digest() for tokens in sets]
        yield (
            batch.drop_columns("text")
            .append_column("n_shingles", pa.array(sets.lengths))
            .append_column("digest", pa.array(digests, pa.binary()))
            .append_column("probe", sets.where(sets.values <= max_hash).to_lists())
        )


def _tokenize(
    batches: Iterator[pa.RecordBatch], similarity: _JaccardSimilarity
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, "text"):
        tokens = similarity.token_sets(batch["text"]).to_lists()
        yield batch.select(["doc_id", "copies"]).append_column("tokens", tokens)


def _probe_groups(
    batches: Iterator[pa.RecordBatch], similarity: _JaccardSimilarity
) -> Iterator[pa.RecordBatch]:
    """Prune queries by overlap with a group's token union, then compare the rest with its members.

    Rows for each probe key are ordered as union, queries, members. In the first batch, members
    also act as queries. A group with no members has no union row.
    """
    for group in groups(batches, *_PROBE_KEY):
        if group["role"][0].as_py() != _UNION:
            continue
        union = group["tokens"][0].values.to_numpy()
        group = group.slice(1)
        sets = Ragged.of_lists(group["tokens"])
        is_member = group["role"].to_numpy() == _MEMBER
        is_query = ~is_member | (group["batch"].to_numpy() == 0)
        members = np.flatnonzero(is_member)
        sizes = sets.lengths
        columns = sets.with_values(find_sorted(union, sets.values))
        columns = columns.where(columns.values >= 0)

        min_union_size = np.maximum(sizes, sizes[members].min())
        queries = np.flatnonzero(
            is_query & similarity.reached(columns.lengths, min_union_size)
        )
        if not len(queries):
            continue
        overlap = _count_overlaps(
            columns.take(queries), columns.take(members), len(union)
        )
        is_match = similarity.reached(
            overlap, sizes[queries, None] + sizes[members] - overlap
        )
        left, right = np.nonzero(is_match & (queries[:, None] < members))
        if len(left):
            ids = group["doc_id"].to_numpy()
            copies = group["copies"].to_numpy()
            yield summarize_edges(ids, copies, queries[left], members[right])


def _count_overlaps(queries: Ragged, members: Ragged, n_columns: int) -> np.ndarray:
    """Count the columns each query shares with each member, using block matrix multiplication."""

    def build_indicator_matrix(sets: Ragged, offset: int) -> np.ndarray:
        block = sets.where(
            (sets.values >= offset) & (sets.values < offset + _SLAB_TOKENS)
        )
        matrix = np.zeros(
            (len(sets), min(_SLAB_TOKENS, n_columns - offset)), np.float32
        )
        matrix[block.owners, block.values - offset] = 1
        return matrix

    return sum(
        (
            build_indicator_matrix(queries, offset)
            @ build_indicator_matrix(members, offset).T
        ).astype(np.int64)
        for offset in range(0, n_columns, _SLAB_TOKENS)
    )
