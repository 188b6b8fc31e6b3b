"""Boilerplate removal with a log-template parse tree, using only built-in Spark functions.

The algorithm is an order-independent adaptation of Drain (He et al., ICWS 2017):

1. Mask tokens that are clearly variable (numbers, email addresses, URLs).
2. Assign each line to a leaf by its token count and leading tokens.
3. Hash each token with its leaf and position, and sort each line's tokens by ascending frequency. If a match
   allows k differing tokens, line and template share one of their k + 1 rarest, which serve as blocking keys.
4. Cluster lines by blocking key and assign each line to its largest cluster. Build each cluster's template
   by majority vote: tokens with a majority are constant, and the rest are wildcards.
5. Compare each template, token by token, with every line that shares a blocking key, so no match is missed.
6. Recluster unmatched lines until no new recurring template appears. Then try each remaining line
   as a template itself, to find the templates that majority voting misses.
7. Drop lines that match a template found in enough documents.

Identical lines are compared only once, using token hashes. Text is shuffled at most once, to apply the removals.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.arrays import bind_once
from pitwall.llm.bitmaps import build_bloom_filter
from pitwall.llm.corpus import text_hash
from pitwall.operators.dedupe import first_per_key
from pitwall.operators.joins import lookup_join, disable_broadcast, filter_by_groups
from pitwall.runtime.frames import get_unused_column_name
from pitwall.runtime.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_result,
)

WILDCARD = "<*>"
VARIABLE_TOKEN_PATTERN = "[0-9@]|://"

_DOCUMENT_KEYS = ["doc_id", "text_hash"]
_LINE_KEYS = [*_DOCUMENT_KEYS, "line_no"]


@dataclass(frozen=True)
class TemplateTreeSettings:
    """Template mining settings. The first ``depth`` tokens determine a line's leaf. A line matches a template if at
    least a ``similarity`` fraction of its tokens match. A template is recurring if found in at least ``min_docs`` documents.
    """

    depth: int = 2
    similarity: float = 0.75
    min_docs: int = 5

    def tokens_needed(self) -> Column:
        """Return the minimum number of matching tokens for a line with ``size`` tokens."""
        return F.ceil(self.similarity * F.col("size")).cast("int")


def drop_recurring_lines(
    docs: DataFrame,
    settings: TemplateTreeSettings = TemplateTreeSettings(),
    *,
    keep_first: bool = True,
) -> DataFrame:
    """Remove lines that match recurring templates from ``text`` and add their count as ``lines_removed``.

    With ``keep_first``, the document with the lowest ``doc_id`` keeps a template's lines, so one copy of
    heavily duplicated text is retained. Lines are split on line feeds, blank lines are always kept, and null
    or empty text is unchanged. Rows with the same id and text count as one document and get the same
    result; rows with a null id are identified by their text and sort last.
    """

    def find_lines_to_drop() -> DataFrame:
        lines = _hash_candidate_lines(docs, settings)
        _, matches = _mine_templates(lines, settings)
        # A template's first document never sorts after a matching line's document, so checking the maximum is enough.
        first_docs = matches.groupBy("variant").agg(F.max("first").alias("first"))
        recurring = lookup_join(lines, first_docs, ["variant"])
        if keep_first:
            recurring = recurring.filter(
                ~_document_sort_key().eqNullSafe(F.col("first"))
            )
        return recurring.groupBy(*_DOCUMENT_KEYS).agg(
            F.collect_set("line_no").alias("line_nos")
        )

    hash_col = get_unused_column_name(docs, "text_hash")
    dropped_lines_col = get_unused_column_name(docs, "line_nos")
    lines_to_drop = materialize_result(docs.sparkSession, find_lines_to_drop).toDF(
        "doc_id", hash_col, dropped_lines_col
    )
    joined = lookup_join(
        docs.withColumn(hash_col, text_hash()),
        lines_to_drop,
        ["doc_id", hash_col],
        "left",
        match_nulls=True,
    )

    def rebuild_text(lines: Column) -> Column:
        retained_line_nos = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), dropped_lines_col
        )
        return F.array_join(
            F.transform(retained_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    text = F.when(F.isnull(dropped_lines_col), F.col("text")).otherwise(
        bind_once(F.split("text", "\n"), rebuild_text)
    )
    removed_count = F.zeroifnull(F.array_size(dropped_lines_col))
    return joined.withColumns({"text": text, "lines_removed": removed_count}).drop(
        hash_col, dropped_lines_col
    )


def find_recurring_templates(
    docs: DataFrame, settings: TemplateTreeSettings = TemplateTreeSettings()
) -> DataFrame:
    """Return the text of each ``template`` that :func:`drop_recurring_lines` removes, with its ``documents`` count."""

    def render_templates() -> DataFrame:
        templates, _ = _mine_templates(_hash_candidate_lines(docs, settings), settings)
        template_hashes = templates.select(
            "template", "documents", F.explode("hashes").alias("hash")
        )
        hashed_lines = _assign_lines_to_leaves(docs, settings).withColumn(
            "hashes", _token_hashes()
        )
        tokens = hashed_lines.select(
            F.posexplode(F.arrays_zip("hashes", "tokens"))
        ).select("pos", "col.*")
        token_lookup = filter_by_groups(
            tokens.toDF("position", "hash", "token"), template_hashes, ["hash"]
        ).distinct()

        position = F.explode(F.sequence(F.lit(0), F.col("size") - 1)).alias("position")
        positions = templates.select("template", "documents", position)
        filled = lookup_join(
            positions,
            lookup_join(template_hashes, token_lookup, ["hash"]),
            positions.columns,
            "left",
        ).fillna({"token": WILDCARD})
        text = F.array_join(
            F.sort_array(F.collect_list(F.struct("position", "token")))["token"], " "
        )
        rendered = filled.groupBy("template", "documents").agg(text.alias("text"))
        return rendered.select(F.col("text").alias("template"), "documents")

    return materialize_result(docs.sparkSession, render_templates)


def _lines(docs: DataFrame) -> DataFrame:
    keyed = docs.select("doc_id", text_hash().alias("text_hash"), "text")
    lines = keyed.select(
        *_DOCUMENT_KEYS, F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    return lines.filter(F.col("line").rlike(r"\S"))


def _tokenize_lines(lines: DataFrame) -> DataFrame:
    """Add masked ``tokens`` and their ``size``. Lines of mostly variable tokens are treated as data and left unmasked."""

    def mask_variable_tokens(tokens: Column) -> Column:
        variable_count = F.size(
            F.filter(tokens, lambda token: token.rlike(VARIABLE_TOKEN_PATTERN))
        )
        masked_tokens = F.transform(
            tokens,
            lambda token: F.when(
                token.rlike(VARIABLE_TOKEN_PATTERN), WILDCARD
            ).otherwise(token),
        )
        return F.when(2 * variable_count <= F.size(tokens), masked_tokens).otherwise(
            tokens
        )

    def split_line(separator: str) -> Column:
        return F.array_remove(F.split("line", separator), "")

    # Fast path: most lines have nothing to mask and use only plain spaces, which Java splits on without a regex.
    is_plain = ~F.col("line").rlike(r"[0123456789@/\t\x0B\f\r]")
    tokens = F.when(is_plain, split_line(" ")).otherwise(
        bind_once(split_line(r"\s+"), mask_variable_tokens)
    )
    return lines.withColumn("tokens", tokens).withColumn("size", F.size("tokens"))


def _assign_lines_to_leaves(
    docs: DataFrame, settings: TemplateTreeSettings
) -> DataFrame:
    return _tokenize_lines(_lines(docs)).withColumn(
        "leaf", F.xxhash64("size", F.slice("tokens", 1, settings.depth))
    )


def _token_hashes() -> Column:
    return F.transform(
        "tokens", lambda token, position: F.xxhash64("leaf", position, token)
    )


def _hash_candidate_lines(docs: DataFrame, settings: TemplateTreeSettings) -> DataFrame:
    """Return candidate recurring lines with their token ``hashes``. Lines with identical tokens share a ``variant``.

    Most lines in a corpus are filtered out here because their leaf has too few lines.
    """
    lines = _assign_lines_to_leaves(docs, settings)
    leaf_counts = lines.groupBy("leaf").count()
    frequent_leaves, metrics = materialize_with_metrics(
        leaf_counts.filter(F.col("count") >= settings.min_docs), leaves=F.count("*")
    )
    flagged = lines.withColumn(
        "hopeful",
        build_bloom_filter(frequent_leaves.select("leaf"), metrics["leaves"])(
            F.col("leaf")
        ),
    )

    # Use explode instead of a filter: predicate pushdown would re-tokenize every line for each reference to the tokens.
    hashes = F.explode(F.when(F.col("hopeful"), F.array(_token_hashes()))).alias(
        "hashes"
    )
    return materialize(
        flagged.select(*_LINE_KEYS, "size", hashes).withColumn(
            "variant", F.xxhash64("hashes")
        )
    )


def _mine_templates(
    lines: DataFrame, settings: TemplateTreeSettings
) -> tuple[DataFrame, DataFrame]:
    """Return the recurring templates and their ``variant`` matches, each match with its template's ``first`` document."""
    variant_docs = materialize(lines.select("variant", *_DOCUMENT_KEYS).distinct())
    variants = materialize(_aggregate_variants(lines, variant_docs, settings))
    unmatched = variants
    use_majority_vote = True
    templates = []
    matches = []
    while True:
        candidate_query = (
            _build_majority_templates(unmatched, settings)
            if use_majority_vote
            else _deduplicate_templates(unmatched)
        )
        candidates, metrics = materialize_with_metrics(
            candidate_query, templates=F.count("*")
        )
        if use_majority_vote and not metrics["templates"]:
            use_majority_vote = False
            continue
        new_matches = _filter_recurring_matches(
            _match_templates(candidates, variants, settings),
            variant_docs,
            unmatched,
            settings,
        )
        templates.append(
            lookup_join(
                candidates,
                new_matches.select("template", "documents").distinct(),
                ["template"],
            )
        )
        matches.append(new_matches)
        if not use_majority_vote:
            return reduce(DataFrame.union, templates), reduce(DataFrame.union, matches)
        if use_majority_vote := not new_matches.isEmpty():
            unmatched = materialize(
                lookup_join(
                    unmatched,
                    new_matches.select("variant").distinct(),
                    ["variant"],
                    "left_anti",
                )
            )


def _aggregate_variants(
    lines: DataFrame, variant_docs: DataFrame, settings: TemplateTreeSettings
) -> DataFrame:
    """Return variants with their document count as ``weight`` and their candidate constant-token ``hashes``, rarest first."""
    weights = variant_docs.groupBy("variant").agg(F.count("*").alias("weight"))
    variants = first_per_key(
        lines.select("variant", "size", "hashes"), ["variant"], "size"
    )
    weighted = materialize(lookup_join(variants, weights, ["variant"]))
    tokens = weighted.select(
        "variant", "size", "weight", F.explode("hashes").alias("hash")
    )
    token_counts = tokens.groupBy("hash").agg(F.sum("weight").alias("count"))
    shared_tokens = lookup_join(
        tokens,
        token_counts.filter(F.col("count") >= min(2, settings.min_docs)),
        ["hash"],
    )
    return _collect_hashes_by_frequency(
        shared_tokens, ["variant", "size", "weight"], settings
    )


def _collect_hashes_by_frequency(
    tokens: DataFrame, group_cols: list[str], settings: TemplateTreeSettings
) -> DataFrame:
    """Collect each group's ``hashes`` and ``counts``, rarest first, dropping groups with too few tokens to match."""
    ordered = tokens.groupBy(*group_cols).agg(
        F.sort_array(F.collect_list(F.struct("count", "hash"))).alias("tokens")
    )
    collected = ordered.select(
        *group_cols,
        F.col("tokens.hash").alias("hashes"),
        F.col("tokens.count").alias("counts"),
    )
    return collected.filter(F.size("hashes") >= settings.tokens_needed())


def _keys(settings: TemplateTreeSettings) -> Column:
    """Explode the rarest hashes into blocking keys (prefix filtering). A matching line and template share at least one."""
    return F.explode(
        F.slice("hashes", 1, F.size("hashes") - settings.tokens_needed() + 1)
    ).alias("key")


def _build_majority_templates(
    variants: DataFrame, settings: TemplateTreeSettings
) -> DataFrame:
    """Build a template for each large enough cluster by majority vote. Each line votes only in its largest cluster."""
    members = variants.select("variant", "weight", _keys(settings))
    cluster_sizes = members.groupBy("key").agg(F.sum("weight").alias("lines"))
    candidates = lookup_join(
        members, cluster_sizes.filter(F.col("lines") >= settings.min_docs), ["key"]
    )
    assignments = materialize(
        first_per_key(candidates, ["variant"], F.desc("lines"), "key")
    )
    cluster_weights = assignments.groupBy("key").agg(F.sum("weight").alias("turnout"))

    assigned_variants = lookup_join(
        variants, assignments.select("variant", "key"), ["variant"]
    )
    votes = assigned_variants.select(
        "key",
        "size",
        "weight",
        F.inline(F.arrays_zip("hashes", "counts")).alias("hash", "count"),
    )
    vote_counts = votes.groupBy("key", "size", "hash", "count").agg(
        F.sum("weight").alias("votes")
    )
    majority_tokens = lookup_join(vote_counts, cluster_weights, ["key"]).filter(
        2 * F.col("votes") > F.col("turnout")
    )
    return _deduplicate_templates(
        _collect_hashes_by_frequency(majority_tokens, ["key", "size"], settings)
    )


def _deduplicate_templates(df: DataFrame) -> DataFrame:
    return first_per_key(
        df.select(F.xxhash64("hashes").alias("template"), "size", "hashes"),
        ["template"],
        "size",
    )


def _match_templates(
    templates: DataFrame, variants: DataFrame, settings: TemplateTreeSettings
) -> DataFrame:
    """Return all (``variant``, ``template``) pairs that meet the similarity threshold."""
    template_keys = disable_broadcast(templates.select("template", _keys(settings)))
    candidate_pairs = (
        lookup_join(variants.select("variant", _keys(settings)), template_keys, ["key"])
        .select("variant", "template")
        .distinct()
    )
    template_hashes = disable_broadcast(
        templates.select("template", F.col("hashes").alias("fixed"))
    )
    variant_hashes = disable_broadcast(variants.select("variant", "size", "hashes"))
    joined = lookup_join(
        lookup_join(candidate_pairs, variant_hashes, ["variant"]),
        template_hashes,
        ["template"],
    )
    is_similar = (
        F.size(F.array_intersect("hashes", "fixed")) >= settings.tokens_needed()
    )
    flagged_pairs = materialize(
        joined.select("variant", "template", is_similar.alias("similar"))
    )
    return flagged_pairs.filter("similar").drop("similar")


def _filter_recurring_matches(
    matches: DataFrame,
    variant_docs: DataFrame,
    unmatched: DataFrame,
    settings: TemplateTreeSettings,
) -> DataFrame:
    """Keep matches whose template is recurring and is the most frequent one for at least one ``unmatched`` variant."""
    template_docs = (
        lookup_join(variant_docs, matches, ["variant"])
        .select("template", *_DOCUMENT_KEYS)
        .distinct()
    )
    template_stats = template_docs.groupBy("template").agg(
        F.count("*").alias("documents"), F.min(_document_sort_key()).alias("first")
    )
    recurring = materialize(
        lookup_join(
            matches,
            template_stats.filter(F.col("documents") >= settings.min_docs),
            ["template"],
        )
    )
    candidates = lookup_join(
        recurring, unmatched.select("variant"), ["variant"], "left_semi"
    )
    best_matches = first_per_key(
        candidates, ["variant"], F.desc("documents"), "template"
    )
    return materialize(filter_by_groups(recurring, best_matches, ["template"]))


def _document_sort_key() -> Column:
    return F.struct(F.isnull("doc_id").alias("unnamed"), *_DOCUMENT_KEYS)
