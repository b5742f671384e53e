"""Benchmark contamination detection using a size-partitioned MinHash containment search.

A short item always has low similarity to a long document, so the search is asymmetric: an item's
sketch holds its smallest shingle hashes, and the fraction found in a document estimates containment.
Items are partitioned by size, and each partition's sketches are just long enough to rule out false
negatives. Candidates are then verified against the actual shingles.

Each corpus scan is prefiltered with a bounded-size Bloom filter. Even when the benchmark is too
large to broadcast, little more than the matching shingles and documents is shuffled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.llm.columns import let, text_or_empty, steps
from quotemill.llm.frames import (
    broadcast_if_small,
    hint_shuffle_join,
    document_key,
    pack_with_key,
    stored,
)
from quotemill.llm.sieve import BloomFilter
from quotemill.operators.skew import skew_join_aggregate

# Sketch hashes beyond the allowed number of misses, so one common phrase doesn't make a candidate.
EXTRA_SKETCH_HASHES = 3


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Return the (`doc_id`, `item_id`) pairs whose `containment` is at least `threshold`.

    Containment is the fraction of an item's distinct shingles that occur anywhere in the document.
    Words are lowercased runs of letters and digits, so matching ignores case and punctuation. A
    text with fewer than `shingle_words` words forms a single shingle and matches only the same
    text. Null and empty texts never match. Duplicate rows in either table count once, and null ids
    are preserved in the output.
    """
    matches = _match_benchmark_items(docs, benchmark, shingle_words, threshold)
    return matches.select("key.doc_id", "item_id", "containment")


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Return `doc_id`, a `contaminated` flag and the match count `n_items` for each input row.

    Matching follows `find_contamination`. `item_id` and `containment` describe the item with the
    highest containment, with ties broken by smallest id.
    """
    best_match = F.min(F.struct((-F.col("containment")).alias("lack"), "item_id"))
    matches = _match_benchmark_items(docs, benchmark, shingle_words, threshold).groupBy(
        "key"
    )
    matches = matches.agg(F.count("*").alias("n_items"), best_match.alias("best"))
    return skew_join_aggregate(
        docs.select(document_key()), matches, ["key"], "left"
    ).select(
        "key.doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "best.item_id",
        (-F.col("best.lack")).alias("containment"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Drop rows matched by `find_contamination`. Other rows, including duplicates, are unchanged."""
    contaminated_keys = stored(
        _match_benchmark_items(docs, benchmark, shingle_words, threshold)
        .select("key")
        .distinct()
    )
    keyed_docs = pack_with_key(docs)
    bloom_filter = BloomFilter(contaminated_keys, "key.doc_id")
    false_positives = bloom_filter.possible(keyed_docs, "key.doc_id").join(
        hint_shuffle_join(contaminated_keys), "key", "left_anti"
    )
    return (
        bloom_filter.ruled_out(keyed_docs, "key.doc_id")
        .union(false_positives)
        .select("row.*")
    )


def _match_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    if not 0 < threshold <= 1:
        raise ValueError("The containment threshold must be above 0 and at most 1.")
    # Deduplicate items by normalized content hash (`wording`) so each text is searched only once.
    content_hash = F.unhex(F.sha2(F.array_join("words", " "), 256)).alias("wording")
    items = benchmark.select("item_id", _normalized_words().alias("words")).select(
        "*", content_hash
    )
    unique_items = items.select("wording", "words").distinct()
    unique_items = unique_items.select(
        "wording", _distinct_shingles(F.col("words"), shingle_words).alias("shingles")
    )
    shingles = stored(
        unique_items.selectExpr(
            "wording", "size(shingles) AS size", "explode(shingles) AS shingle"
        )
    )
    texts = docs.select(document_key(), "text")
    candidates = stored(
        _find_candidates(
            texts,
            stored(_build_sketches(shingles, shingle_words, threshold)),
            shingle_words,
        )
    )
    verified = _verify_candidates(texts, candidates, shingles, shingle_words, threshold)
    item_ids = items.select("wording", "item_id").distinct()
    return skew_join_aggregate(verified, item_ids, ["wording"]).drop("wording")


def _build_sketches(
    shingles: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Return one row per `wording` and sketch `hash`, with the candidate threshold `hits_needed`.

    Size partitions are bounded by powers of two. Shingles shared by several items, such as task
    instructions, rank last because any document containing one would join to all of those items.
    """
    shingle_counts = shingles.groupBy("shingle").agg(F.count("*").alias("sharing"))
    hashed = skew_join_aggregate(shingles, shingle_counts, ["shingle"]).withColumn(
        "hash", _shingle_hashes(F.split("shingle", " "), shingle_words)[0]
    )
    size = F.col("size")
    partition_limit = F.pow(F.lit(2), F.ceil(F.log2(size)))
    sketch_size = F.least(
        size, _max_missing_shingles(partition_limit, threshold) + EXTRA_SKETCH_HASHES
    )
    rank = F.row_number().over(Window.partitionBy("wording").orderBy("sharing", "hash"))
    sketches = hashed.withColumn("rank", rank).filter(F.col("rank") <= sketch_size)
    hits_needed = (sketch_size - _max_missing_shingles(size, threshold)).alias(
        "hits_needed"
    )
    return sketches.select("hash", "wording", "rank", hits_needed)


def _find_candidates(
    texts: DataFrame, sketches: DataFrame, shingle_words: int
) -> DataFrame:
    """Return the (`key`, `wording`) pairs that match at least `hits_needed` sketch hashes."""
    hashes = texts.select(
        "key",
        F.explode(_shingle_hashes(_normalized_words(), shingle_words)).alias("hash"),
    )
    hashes = BloomFilter(sketches, "hash").possible(hashes, "hash")
    hits = hashes.join(broadcast_if_small(sketches), "hash").groupBy(
        "key", "wording", "hits_needed"
    )
    hits = hits.agg(F.size(F.collect_set("rank")).alias("hits"))
    return hits.filter("hits >= hits_needed").select("key", "wording")


def _verify_candidates(
    texts: DataFrame,
    candidates: DataFrame,
    shingles: DataFrame,
    shingle_words: int,
    threshold: float,
) -> DataFrame:
    """Compute exact `containment` from the shingle text and keep candidates that meet `threshold`."""
    candidate_docs = BloomFilter(candidates, "key.doc_id").possible(texts, "key.doc_id")
    doc_shingles = candidate_docs.select(
        "key",
        F.explode(_distinct_shingles(_normalized_words(), shingle_words)).alias(
            "shingle"
        ),
    )
    doc_shingles = BloomFilter(shingles, "shingle").possible(doc_shingles, "shingle")
    item_shingles = candidates.join(shingles, "wording")
    overlap = item_shingles.join(
        hint_shuffle_join(doc_shingles), ["key", "shingle"], "left_semi"
    )
    overlap = overlap.groupBy("key", "wording", "size").agg(
        F.count("*").alias("shared")
    )
    meets_threshold = F.col("size") - F.col("shared") <= _max_missing_shingles(
        F.col("size"), threshold
    )
    return overlap.filter(meets_threshold).selectExpr(
        "key", "wording", "shared / size AS containment"
    )


def _max_missing_shingles(size: Column, threshold: float) -> Column:
    """Return how many item shingles a match may miss, using decimals to avoid rounding error."""
    return size - F.ceil(size.cast("long") * F.lit(threshold).cast("decimal(10,9)"))


def _normalized_words() -> Column:
    return F.array_remove(
        F.split(F.lower(text_or_empty("text")), r"[^\p{L}\p{M}\p{N}]+"), ""
    )


def _shingle_starts(words: Column, shingle_words: int) -> Column:
    return steps(
        F.greatest(
            F.size(words) - (shingle_words - 1), F.least(F.size(words), F.lit(1))
        )
    )


def _distinct_shingles(words: Column, shingle_words: int) -> Column:
    """Return the distinct shingles as space-separated strings."""

    def build_shingles(words: Column) -> Column:
        starts = _shingle_starts(words, shingle_words)
        return F.transform(
            starts,
            lambda start: F.array_join(F.slice(words, start + 1, shingle_words), " "),
        )

    return F.array_distinct(let(words, build_shingles))


def _shingle_hashes(words: Column, shingle_words: int) -> Column:
    """Hash each shingle by combining its word hashes, without building the shingle string."""

    def hash_shingles(word_hashes: Column) -> Column:
        return F.transform(
            _shingle_starts(word_hashes, shingle_words),
            lambda start: F.xxhash64(
                *(F.get(word_hashes, start + offset) for offset in range(shingle_words))
            ),
        )

    return let(F.transform(words, lambda word: F.xxhash64(word)), hash_shingles)
