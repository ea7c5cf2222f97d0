"""Learn rewrite rules for abbreviations and legal-form variants in reported names, such as ``BCO`` for ``BANCO``.

The two names of a confirmed pair are aligned on their shared tokens (anchors). The text between anchors in the reported
name is a variant of the corresponding text in the registry name. A variant becomes a rule if it meets the minimum
support and confidence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode_outer,
    inline_outer,
    lit,
    map_from_entries,
    map_values,
    map_zip_with,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from bankweave.domain import MATCH_THRESHOLD, clean_registry_name, clean_reported_name
from bankweave.operators.fields import first_rejection_reason
from bankweave.operators.fuzzy import fuzzy_join
from bankweave.operators.joins import MATCH, join_lookup
from bankweave.operators.ranking import best_per_key
from bankweave.plans.names import count_names, link_to_banks, extract_reported_names
from bankweave.sinks.files import write_table
from bankweave.sources.tables import read_table
from bankweave.workspace import (
    MaterializedResult,
    materialize,
    new_scratch_path,
    store,
    run_concurrently,
)

MIN_SUPPORT = 3
MIN_CONFIDENCE = 0.5


def learn_rewrite_rules(reviews: DataFrame) -> DataFrame:
    """Learn rules that map a ``variant`` to its ``standard`` form.

    ``sightings`` is the rule's support: the number of distinct confirmed pairs in which it occurs. ``confidence`` is
    that support divided by the number of distinct confirmed pairs whose reported name contains the variant.
    """
    names = clean_reported_name("reported_name"), clean_registry_name("registry_name")
    confirmed = (
        reviews.filter(col("same_bank") == 1)
        .select(*map(_words, names))
        .toDF("words", "listed")
    )
    pairs = materialize(confirmed.distinct().dropna())

    anchors = array_intersect(_singleton_words("words"), _singleton_words("listed"))
    aligned_gaps = map_zip_with(
        _gaps_by_anchor("words"),
        _gaps_by_anchor("listed"),
        lambda _, reported, registry: struct(
            reported.alias("variant"), registry.alias("standard")
        ),
    )
    candidate_rules = materialize(
        pairs.withColumn("anchors", anchors)
        .select(inline_outer(array_distinct(map_values(aligned_gaps))))
        .filter((col("variant") != col("standard")) & (col("variant") != ""))
        .groupBy("variant", "standard")
        .agg(count("*").alias("sightings"))
        .filter(col("sightings") >= MIN_SUPPORT)
    )
    phrases = pairs.select(
        explode_outer(
            array_distinct(_candidate_phrases(candidate_rules)["variant"])
        ).alias("variant")
    )
    variant_counts = phrases.groupBy("variant").count()
    return (
        best_per_key(candidate_rules, ["variant"], "sightings", ["standard"])
        .join(variant_counts, "variant")
        .select(
            "variant",
            "standard",
            "sightings",
            (col("sightings") / col("count")).alias("confidence"),
        )
        .filter(col("confidence") >= MIN_CONFIDENCE)
    )


def with_rewritten_name(
    df: DataFrame, name: str, rules: DataFrame | MaterializedResult
) -> DataFrame:
    """Add ``rewritten_name``, replacing variants with their standard forms from left to right, longest match first."""
    names = df.select(name).distinct().withColumn("words", _words(col(name)))
    phrases = _candidate_phrases(
        rules.table if isinstance(rules, MaterializedResult) else rules
    )
    rule_matches = join_lookup(
        names.select(name, inline_outer(phrases)), rules, ["variant"]
    )
    edit = struct("start", (-col("size")).alias("brevity"), "size", "standard")
    edits = rule_matches.groupBy(name).agg(
        sort_array(collect_list(edit)).alias("edits")
    )

    def apply_edit(acc: Column, edit: Column) -> Column:
        parts = concat(
            acc.parts,
            F.slice("words", acc.next, edit.start - acc.next),
            array(edit.standard),
        )
        updated = struct(
            parts.alias("parts"), (edit.start + edit["size"]).alias("next")
        )
        return when(edit.start >= acc.next, updated).otherwise(acc)

    def finish(acc: Column) -> Column:
        return array_join(
            array_remove(
                concat(acc.parts, F.slice("words", acc.next, F.size("words"))), ""
            ),
            " ",
        )

    initial_state = struct(
        array().cast("array<string>").alias("parts"), lit(1).alias("next")
    )
    rewritten = aggregate("edits", initial_state, apply_edit, finish).alias(
        "rewritten_name"
    )
    rewritten_names = edits.withColumn("words", _words(col(name))).select(
        name, rewritten
    )
    return join_lookup(df, rewritten_names, [name], "left").withColumn(
        "rewritten_name", coalesce("rewritten_name", name)
    )


def link_with_rewrites(
    name_counts: DataFrame, lookup: DataFrame, reviews: DataFrame, rules_path: str
) -> DataFrame:
    """Link each clean name directly, then retry unmatched names with the rewrite rules applied to both sides.

    Direct links are always preserved. The rules are learned from ``reviews`` and written to ``rules_path``.
    """
    spark = lookup.sparkSession
    rules, initial_links = run_concurrently(
        spark,
        lambda: store(write_table(learn_rewrite_rules(reviews), rules_path)),
        lambda: link_to_banks(materialize(name_counts), lookup, "left"),
    )
    direct_links = initial_links.withColumnsRenamed(
        {MATCH: "direct", "score": "direct_score"}
    )
    names, banks = run_concurrently(
        spark,
        lambda: with_rewritten_name(direct_links, "clean_name", rules),
        lambda: with_rewritten_name(lookup, "banco_ds_nome", rules),
    )
    names = names.withColumn(
        "open_name", when(col("direct").isNull(), col("rewritten_name"))
    )
    linked = fuzzy_join(
        names,
        banks,
        "open_name",
        "rewritten_name",
        ["banco_id"],
        MATCH_THRESHOLD,
        "left",
    )
    link_conditions = {
        "direct": col("direct").isNotNull(),
        "rewritten": col(MATCH).isNotNull(),
        "none": lit(True),
    }
    return linked.select(
        *name_counts.columns,
        "rewritten_name",
        first_rejection_reason(link_conditions).alias("link_rule"),
        *(
            coalesce(f"direct.{field}", f"{MATCH}.{field}").alias(field)
            for field in ("banco_id", "banco_ds_nome")
        ),
        coalesce("direct_score", "score").alias("score"),
    )


def _words(name: Column) -> Column:
    return regexp_extract_all(name, lit(r"(?U)\S+"), 0)


def _singleton_words(words_col: str) -> Column:
    """Return the words that occur exactly once."""
    duplicates = F.filter(
        words_col, lambda word, index: array_position(words_col, word) <= index
    )
    return array_except(words_col, duplicates)


def _gaps_by_anchor(words_col: str) -> Column:
    """Map each word in ``anchors`` to the non-anchor words just before it. Trailing words get an empty-string key."""

    def delimit_anchor(word: Column) -> Column:
        return when(
            array_contains("anchors", word), concat(lit("\t"), word, lit("\n"))
        ).otherwise(word)

    delimited = transform(words_col, delimit_anchor)
    segments = transform(
        split(concat(array_join(delimited, " "), lit("\t")), "\n"),
        lambda s: split(s, "\t"),
    )
    return map_from_entries(
        transform(segments, lambda segment: struct(segment[1], trim(segment[0])))
    )


def _candidate_phrases(variants: DataFrame) -> Column:
    """Return the n-grams of ``words`` for every ``variant`` length, each with its 1-based ``start`` and ``size``."""
    (ngram_sizes,) = variants.agg(
        sort_array(collect_set(F.size(_words(col("variant")))))
    ).first()

    def build_ngrams(size: int) -> Column:
        def ngram_at(_: Column, index: Column) -> Column:
            text = array_join(F.slice("words", index + 1, size), " ")
            return struct(
                text.alias("variant"),
                (index + 1).alias("start"),
                lit(size).alias("size"),
            )

        return transform(F.slice("words", size, F.size("words")), ngram_at)

    return concat(*map(build_ngrams, ngram_sizes or [1]))


def learned_name_rewrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn and save name rewrite rules from confirmed pairs, and use them to link more complaint names."""
    names = count_names(
        extract_reported_names(read_table(spark, data_dir, "complaints"))
    )
    lookup = read_table(spark, data_dir, "bank_lookup")
    reviews = read_table(spark, data_dir, "name_reviews")
    return link_with_rewrites(
        names, lookup, reviews, new_scratch_path(spark, "rewrites")
    )
