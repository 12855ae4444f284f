"""License notice detection by diagonal voting, using only built-in Spark functions.

Each word n-gram in a document that matches a template n-gram votes for an alignment *diagonal*: the
word offset at which the template would start. An exact match puts all votes on one diagonal. An
insertion or deletion shifts later votes to a nearby diagonal, so those are merged and verified.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from counterfoil.llm.frames import select_texts, text_variant_hash

# Matches a word in ASCII-lowercased text: a run of digits, a-z and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Limits the size of the broadcast template table.
_MAX_TEMPLATE_WORDS = 100_000

_TEXT_KEY = ["doc_id", "variant", "n_words"]


@dataclass(frozen=True)
class LicenseTemplate:
    """Reference text and match criteria for a license.

    A span matches if it contains at least the `coverage` fraction of the template's words in order,
    plus all `key_words`, which distinguish this license from similar ones. A coverage of 1 requires
    the words to be consecutive.
    """

    label: str
    text: str
    coverage: float = 1.0
    key_words: str = ""

    @property
    def words(self) -> list[str]:
        return _split_words(self.text)


# Names of the three most common software licenses.
NAME_TEMPLATES = (
    LicenseTemplate("mit", "MIT License"),
    LicenseTemplate("apache", "Apache License"),
    LicenseTemplate("gpl", "General Public License"),
)

# Standard short notices and opening clauses of widely used licenses.
NOTICE_TEMPLATES = (
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
    LicenseTemplate(
        "apache-2.0", "Licensed under the Apache License, Version 2.0", 0.6, "Apache 2"
    ),
    LicenseTemplate("gpl-2.0", "GNU General Public License, version 2", 0.8, "2"),
    LicenseTemplate("gpl-3.0", "GNU General Public License, version 3", 0.8, "3"),
    LicenseTemplate("lgpl", "GNU Lesser General Public License", 0.8, "Lesser"),
    LicenseTemplate("agpl", "GNU Affero General Public License", 0.8, "Affero"),
    LicenseTemplate("cc-by-4.0", "CC BY 4.0"),
    LicenseTemplate(
        "cc-by-4.0", "Creative Commons Attribution 4.0 International License", 0.7, "4"
    ),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc0", "CC0 1.0 Universal"),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
        0.7,
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        0.7,
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        0.7,
    ),
    LicenseTemplate(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        0.7,
        "Mozilla",
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        0.7,
    ),
)


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = NAME_TEMPLATES + NOTICE_TEMPLATES,
    ngram_size: int = 3,
    max_drift: int = 3,
) -> DataFrame:
    """Find all spans in each document that match a license template.

    Returns `doc_id`, `n_words` and `spans`, an array sorted by position. Each span has `first_word`
    and `last_word` (zero-based), `template` (its index in `templates`), `label` and `coverage`.
    Documents with no match or no text get an empty array. Rows with the same id and text are
    deduplicated.

    Args:
        templates: Limited to 100,000 words in total because they are broadcast.
        ngram_size: Number of words per n-gram. A shorter template is a single n-gram.
        max_drift: Maximum distance, in words, between neighbouring diagonals of one notice.
    """
    if not templates or not all(template.words for template in templates):
        raise ValueError("there must be templates, and each must have a word")
    if sum(len(template.words) for template in templates) > _MAX_TEMPLATE_WORDS:
        raise ValueError(f"the templates may have {_MAX_TEMPLATE_WORDS} words at most")

    matches = _match_ngrams(
        select_texts(documents, text_variant_hash()), templates, ngram_size
    )
    diagonals = matches.groupBy(*_TEXT_KEY, "rule", "diagonal").agg(
        F.collect_set("at").alias("grams")
    )
    spans = _verify_candidates(_merge_diagonals(diagonals, max_drift))
    doc_spans = spans.groupBy(*_TEXT_KEY).agg(
        F.sort_array(F.collect_list("span")).alias("spans")
    )
    return doc_spans.drop("variant")


def _split_words(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.encode().lower().decode())


def _template_ngrams(
    spark: SparkSession, templates: Sequence[LicenseTemplate], ngram_size: int
) -> DataFrame:
    """Return one row per template n-gram: its `rule`, word offset `at`, `gram` text and `hash`."""
    rows = []
    for template_index, template in enumerate(templates):
        words, key_words = template.words, _split_words(template.key_words)
        key_word_positions = [
            position for position, word in enumerate(words) if word in key_words
        ]
        rule = F.struct(
            F.lit(template_index).alias("template"),
            F.lit(template.label).alias("label"),
            F.lit(len(words)).alias("size"),
            F.lit(min(ngram_size, len(words))).alias("width"),
            F.lit(float(template.coverage)).alias("coverage"),
            F.lit(key_word_positions).cast("array<int>").alias("keys"),
        )
        rows.append(F.struct(rule.alias("rule"), F.lit(" ".join(words)).alias("text")))
    ngram = F.array_join(
        F.slice(F.split("text", " "), F.col("at") + 1, F.col("rule.width")), " "
    )
    return (
        spark.range(1, numPartitions=1)
        .select(F.inline(F.array(*rows)))
        .withColumn("at", F.explode(F.expr("sequence(0, rule.size - rule.width)")))
        .select(
            "rule",
            "at",
            ngram.alias("gram"),
            F.xxhash64(F.split(ngram, " ")).alias("hash"),
        )
    )


def _match_ngrams(
    texts: DataFrame, templates: Sequence[LicenseTemplate], ngram_size: int
) -> DataFrame:
    """Return one row per n-gram match. Every text keeps at least one row, possibly with a null `rule`."""
    lowered = F.translate("text", ascii_uppercase, ascii_lowercase)
    words = texts.withColumn(
        "words", F.regexp_extract_all(lowered, F.lit(WORD_PATTERN), 0)
    )
    words = words.withColumn("n_words", F.size("words").cast("long"))
    shifted = (
        F.slice("words", offset + 1, F.size("words")) for offset in range(ngram_size)
    )
    ngrams = words.select(
        *_TEXT_KEY, F.posexplode_outer(F.arrays_zip(*shifted)).alias("word", "next")
    )

    ngram_words = [F.col("next")[str(offset)] for offset in range(ngram_size)]
    ngram_sizes = sorted(
        {min(ngram_size, len(template.words)) for template in templates}
    )
    hashes = F.array(*(F.xxhash64(*ngram_words[:size]) for size in ngram_sizes))
    template_ngrams = _template_ngrams(texts.sparkSession, templates, ngram_size)
    matched = ngrams.withColumn("hash", F.explode(hashes)).join(
        F.broadcast(template_ngrams), "hash", "left"
    )
    matched = matched.where("rule IS NOT NULL OR coalesce(word, 0) = 0")

    ngram_text = F.array_join(
        F.slice(F.array(*ngram_words), 1, F.col("rule.width")), " "
    )
    rule = F.when(ngram_text == F.col("gram"), F.col("rule")).alias("rule")
    return matched.select(
        *_TEXT_KEY, rule, "at", (F.col("word") - F.col("at")).alias("diagonal")
    )


def _merge_diagonals(diagonals: DataFrame, max_drift: int) -> DataFrame:
    """Merge nearby diagonals into candidates, each with its `pairs` of matching word positions."""
    diagonal_window = Window.partitionBy(*_TEXT_KEY, "rule").orderBy("diagonal")
    gap = F.col("diagonal") - F.lag("diagonal").over(diagonal_window)
    is_same_candidate = (F.col("rule.coverage") < 1) & (gap <= max_drift)
    pairs = F.expr("""flatten(transform(grams, first -> transform(
            sequence(first, first + rule.width - 1), at -> struct(at, at + diagonal AS word)
        )))""")
    return (
        diagonals.repartition(*_TEXT_KEY)
        .withColumn("opens", F.when(is_same_candidate, 0).otherwise(1))
        .withColumn("candidate", F.sum("opens").over(diagonal_window))
        .groupBy(*_TEXT_KEY, "rule", "candidate")
        .agg(F.sort_array(F.flatten(F.collect_list(pairs))).alias("pairs"))
    )


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Return a `span` per candidate, or null if its in-order word matches don't satisfy the rule."""

    def extend_chain(chain: Column, pair: Column) -> Column:
        last_pair = F.try_element_at(chain, F.lit(-1))
        is_out_of_order = (pair["at"] <= last_pair["at"]) | (
            pair["word"] <= last_pair["word"]
        )
        return F.when(is_out_of_order, chain).otherwise(F.concat(chain, F.array(pair)))

    empty_chain = F.array().cast("array<struct<at: int, word: int>>")
    chained = candidates.withColumn(
        "chain", F.aggregate("pairs", empty_chain, extend_chain)
    )
    coverage = F.size("chain") / F.col("rule.size")
    has_key_words = F.size(F.array_except("rule.keys", "chain.at")) == 0
    span = F.struct(
        F.array_min("chain.word").cast("long").alias("first_word"),
        F.array_max("chain.word").cast("long").alias("last_word"),
        F.col("rule.template"),
        F.col("rule.label"),
        coverage.alias("coverage"),
    )
    is_match = (coverage >= F.col("rule.coverage")) & has_key_words
    return chained.select(*_TEXT_KEY, F.when(is_match, span).alias("span"))
