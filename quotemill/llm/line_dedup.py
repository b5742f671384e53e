"""Boilerplate line removal by mining recurring templates with a fixed-depth parse tree.

As in log parsing (He et al., 2017), each line is routed to a leaf by its token count and leading
tokens, and the lines in a leaf are generalized into templates. Here templates are based on frequency
rather than arrival order: a line keeps the tokens that occur most often at the same position in its
leaf, and the rest become wildcards. The result is therefore independent of row order, and a leaf's
lines never need to be collected in one place.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm.columns import let, steps, split_words
from quotemill.llm.frames import hint_shuffle_join, document_key, pack_with_key, stored
from quotemill.operators.skew import skew_join_aggregate

WILDCARD = "<*>"
_TOKEN_WITH_DIGIT = r"(?<!\S)[^\s\d]*+\d\S*+"


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Template mining settings. A template found in at least `min_docs` documents is boilerplate.

    Tokens containing a digit are always masked. The first `depth` tokens select the leaf. Up to
    `max_fields` other tokens can become wildcards, provided that at least a `similarity` fraction
    of the line's tokens is retained.
    """

    depth: int = 2
    similarity: float = 0.7
    max_fields: int = 3
    min_docs: int = 5


def drop_template_lines(
    docs: DataFrame, config: TemplateTreeConfig = TemplateTreeConfig()
) -> DataFrame:
    """Remove boilerplate lines from `text` and add `n_lines` and `n_dropped` columns.

    Lines are split on `\\n`. Every occurrence of a recurring template is dropped, including the
    first. Blank lines and lines that repeat only within one document are kept. Null text stays null
    and has zero lines. Duplicate rows count as one document but are all returned, and null ids are
    treated like any other id. Lines and texts are parsed in full, regardless of length.
    """
    dropped = (
        _find_boilerplate_lines(docs, config)
        .groupBy("key")
        .agg(F.collect_set("line_no").alias("dropped"))
    )
    keyed_docs = pack_with_key(docs).join(
        hint_shuffle_join(stored(dropped)), "key", "left"
    )
    dropped = F.coalesce("dropped", F.array())

    def build_cleaned_row(lines: Column) -> Column:
        retained_lines = F.transform(
            F.array_except(steps(F.size(lines)), dropped),
            lambda line_no: lines[line_no],
        )
        return (
            F.col("row")
            .withField(
                "text", F.when(lines.isNotNull(), F.array_join(retained_lines, "\n"))
            )
            .withField("n_lines", F.greatest(F.size(lines), F.lit(0)).cast("long"))
            .withField("n_dropped", F.size(dropped).cast("long"))
        )

    return keyed_docs.select(
        F.inline(F.array(let(_split_lines("row.text"), build_cleaned_row)))
    )


def find_recurring_templates(
    docs: DataFrame, config: TemplateTreeConfig = TemplateTreeConfig()
) -> DataFrame:
    """Return each `template` that `drop_template_lines` removes, with its `n_docs` and `n_lines`."""
    lines = _find_boilerplate_lines(docs, config).distinct()
    return lines.groupBy("template", "n_docs").agg(F.count("*").alias("n_lines"))


def _find_boilerplate_lines(docs: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Return each boilerplate line's `key`, `line_no` and `template`, plus the template's `n_docs`."""
    lines = stored(_find_candidate_lines(docs.select(document_key(), "text"), config))
    line_counts = lines.groupBy("shape", "masked").agg(F.count("*").alias("copies"))
    templates = _extract_templates(stored(line_counts), config)
    templates = stored(templates.withColumn("template_id", _digest("template")))
    parsed = lines.select("key", "line_no", "shape").join(templates, "shape")
    doc_counts = parsed.groupBy("template_id").agg(
        F.count_distinct("key").alias("n_docs")
    )
    recurring = doc_counts.filter(F.col("n_docs") >= config.min_docs)
    return skew_join_aggregate(parsed, recurring, ["template_id"]).drop(
        "shape", "template_id"
    )


def _find_candidate_lines(texts: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Return lines that may match a recurring template, as `masked` text and its digest, `shape`.

    Each line is split into `max_fields + 1` parts, so at least one part is identical across all
    lines of a template. Counting parts filters out nearly all prose before any tokens are shuffled.
    """
    parts = F.transform(
        _split_lines("text"),
        lambda line: let(_tokenize_line(line), lambda t: _part_hashes(t, config)),
    )
    parts = stored(texts.select("key", parts.alias("lines")))
    parts = parts.select("key", F.posexplode("lines").alias("line_no", "parts"))
    parts = parts.select("key", "line_no", F.explode("parts").alias("part"))
    frequent_parts = (
        parts.groupBy("part")
        .count()
        .filter(F.col("count") >= config.min_docs)
        .select("part")
    )
    candidates = skew_join_aggregate(
        hint_shuffle_join(parts), frequent_parts, ["part"], "left_semi"
    )
    candidates = stored(
        candidates.groupBy("key").agg(F.collect_set("line_no").alias("wanted"))
    )

    def select_candidates(lines: Column) -> Column:
        def mask_line(line_no: Column) -> Column:
            masked = F.array_join(_tokenize_line(lines[line_no]), " ")
            return F.struct(line_no.alias("line_no"), masked.alias("masked"))

        return F.transform("wanted", mask_line)

    lines = texts.join(hint_shuffle_join(candidates), "key")
    lines = lines.select("key", F.inline(let(_split_lines("text"), select_candidates)))
    return lines.withColumn("shape", _digest("masked"))


def _extract_templates(line_counts: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Derive the `template` for each `shape`. Tokens tied at the support cutoff are all retained."""

    def hash_token_positions(tokens: Column) -> Column:
        return let(
            _leaf_hash(tokens, config),
            lambda leaf: F.transform(
                tokens, lambda token, pos: F.xxhash64(leaf, pos, token)
            ),
        )

    token_hashes = F.posexplode(
        let(F.split("masked", " "), hash_token_positions)
    ).alias("place", "cell")
    tokens = line_counts.select("shape", "copies", token_hashes)
    supports = tokens.groupBy("cell").agg(F.sum("copies").alias("support"))
    ordered_supports = F.sort_array(F.collect_list(F.struct("place", "support")))[
        "support"
    ]
    supports = skew_join_aggregate(
        hint_shuffle_join(tokens), supports, ["cell"]
    ).groupBy("shape")
    lines_with_support = line_counts.join(
        hint_shuffle_join(supports.agg(ordered_supports.alias("supports"))), "shape"
    )
    n_tokens = F.size("supports")
    min_retained = F.ceil(
        n_tokens * F.lit(config.similarity).cast("decimal(10,9)")
    ).cast("int")
    n_retained = F.greatest(min_retained, n_tokens - config.max_fields, F.lit(1))

    def mask_rare_tokens(min_support: Column) -> Column:
        return F.zip_with(
            F.split("masked", " "),
            "supports",
            lambda token, support: F.when(support >= min_support, token).otherwise(
                WILDCARD
            ),
        )

    template = let(
        F.element_at(F.sort_array("supports", asc=False), n_retained), mask_rare_tokens
    )
    return lines_with_support.select(
        "shape", F.array_join(template, " ").alias("template")
    )


def _split_lines(col_name: str) -> Column:
    return F.split(F.col(col_name).cast("string"), "\n")


def _tokenize_line(line: Column) -> Column:
    masked = F.when(
        line.rlike(r"\d"), F.regexp_replace(line, _TOKEN_WITH_DIGIT, WILDCARD)
    )
    return split_words(masked.otherwise(line))


def _leaf_hash(tokens: Column, config: TemplateTreeConfig) -> Column:
    return F.xxhash64(F.size(tokens), F.slice(tokens, 1, config.depth))


def _part_hashes(tokens: Column, config: TemplateTreeConfig) -> Column:
    """Split tokens after the first `depth` into `max_fields + 1` parts and hash each with the leaf."""
    n_parts = config.max_fields + 1
    width = F.greatest(
        F.ceil((F.size(tokens) - config.depth) / n_parts).cast("int"), F.lit(1)
    )
    parts = [
        F.slice(tokens, config.depth + index * width + 1, width)
        for index in range(n_parts)
    ]
    hashes = [
        F.xxhash64(_leaf_hash(tokens, config), F.lit(index), part)
        for index, part in enumerate(parts)
    ]
    return F.when(F.size(tokens) > 0, F.array(*hashes))


def _digest(col_name: str) -> Column:
    return F.unhex(F.substring(F.sha2(col_name, 256), 1, 32))
