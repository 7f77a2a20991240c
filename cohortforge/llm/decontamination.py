"""Detect exact and near-duplicate benchmark items in documents, using only built-in Spark functions.

1. Split texts into shingles of lowercased words. Shingles shared by many items are down-weighted, so a common
   instruction or template is weak evidence.
2. Slide an item-length window over each document and compute its weighted SimHash. Shingles found in no item of that
   length would only add noise, so they are excluded; a window with too many of them could never pass step 4 and is
   skipped. Nearly all text is therefore filtered out during the scan, and only matching shingles are shuffled.
3. Use multi-index hashing over fingerprint blocks to find every item within the Hamming radius of a window (Norouzi,
   Punjani and Fleet, 2012).
4. Verify each candidate with the exact weighted Jaccard similarity of the two shingle multisets.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortforge.errors import UsageError
from cohortforge.llm.corpus import text_hash, exclude_documents
from cohortforge.operators.bloom import BloomFilter
from cohortforge.operators.frames import MAX_BROADCAST_BYTES, is_small, lookup_table
from cohortforge.session import materialize

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Weight of a shingle that occurs in at most one item. Integer weights keep all sums exact.
MAX_SHINGLE_WEIGHT = 1024


@dataclass(frozen=True)
class LeakSearchSettings:
    """Settings for matching document windows to benchmark items.

    A match needs 64-bit fingerprints within Hamming distance ``radius`` and similarity of at least ``min_similarity``.
    At a similarity of 0.8, the distance averages 7 bits and is at most 13 for 99% of windows.
    Tables derived from the benchmark are broadcast up to ``broadcast_bytes`` and shuffled if larger.
    """

    shingle_words: int = 5
    radius: int = 13
    min_similarity: float = 0.8
    broadcast_bytes: int = MAX_BROADCAST_BYTES

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 <= self.radius <= 64
            or not 0 < self.min_similarity <= 1
        ):
            raise UsageError(
                "Shingles need a word, the radius is 0 to 64, and the similarity above 0 and at most 1."
            )


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: LeakSearchSettings = LeakSearchSettings(),
) -> DataFrame:
    """Return the most similar window for each matching (document, item) pair, taking the earliest on ties.

    Output columns: ``doc_id``, ``text_hash``, ``item_id``, ``similarity``, ``distance`` (Hamming distance in bits) and
    ``first_word`` (the window's 0-based word offset). Matching ignores case and punctuation. An item shorter than a
    shingle is treated as one shingle, and a document shorter than an item as one window. Texts that are null or have
    no words never match, null ids are preserved, and duplicate rows count once. Other input columns are ignored; an
    empty input produces no rows.
    """
    items = _prepare_benchmark_items(benchmark, settings)
    item_shingles = _weight_item_shingles(items)
    widths = [row.width for row in items.select("width").distinct().collect()]
    shingle_hits = _find_matching_shingles(documents, widths, item_shingles, settings)
    candidates = materialize(
        _join_within_hamming_radius(
            materialize(_build_sliding_windows(shingle_hits, settings)),
            _item_fingerprints(item_shingles),
            settings,
        )
    )
    matches = _with_similarity(
        candidates, shingle_hits, item_shingles, settings
    ).filter(F.col("similarity") >= settings.min_similarity)

    match = F.struct("similarity", "distance", F.expr("last - size + 1 AS first_word"))
    best_matches = matches.groupBy("doc_id", "text_hash", "item_key").agg(
        F.max_by(match, F.struct("similarity", -F.col("last"))).alias("best")
    )
    item_ids = lookup_table(
        items.select("item_key", "item_id").distinct(), settings.broadcast_bytes
    )
    return best_matches.join(item_ids, "item_key").select(
        "doc_id", "text_hash", "item_id", "best.*"
    )


def flag_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: LeakSearchSettings = LeakSearchSettings(),
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the best ``find_leaks`` match for each input row.

    Similarity ties are broken by the lowest item id. The match columns are null for uncontaminated documents.
    """
    match = F.struct(
        (-F.col("similarity")).alias("order"),
        "item_id",
        "similarity",
        "distance",
        "first_word",
    )
    keys = F.col("doc_id").alias("leaked_id"), F.col("text_hash").alias("leaked_hash")
    leaks_by_doc = find_leaks(documents, benchmark, settings).groupBy(*keys)
    leak_summary = lookup_table(
        leaks_by_doc.agg(F.count("*").alias("n"), F.min(match).alias("best")),
        settings.broadcast_bytes,
    )
    join_condition = F.col("doc_id").eqNullSafe(F.col("leaked_id")) & (
        F.col("text_hash") == F.col("leaked_hash")
    )
    flags = F.col("n").isNotNull().alias("contaminated"), F.coalesce(
        "n", F.lit(0)
    ).alias("n_items")
    joined = documents.select("doc_id", text_hash()).join(
        leak_summary, join_condition, "left"
    )
    return joined.select("doc_id", *flags, "best.*").drop("order")


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: LeakSearchSettings = LeakSearchSettings(),
) -> DataFrame:
    """Drop documents in which ``find_leaks`` detects a benchmark item, leaving other rows unchanged."""
    return exclude_documents(
        documents, find_leaks(documents, benchmark, settings), settings.broadcast_bytes
    )


def _words() -> Column:
    return F.regexp_extract_all(F.lower("text"), F.lit(WORD_PATTERN), 0).alias("words")


def _explode_shingles(tokenized: DataFrame) -> DataFrame:
    """Explode ``words`` into hashed shingles of ``width`` words, with ``position`` and the text's ``n_shingles``."""
    with_counts = tokenized.withColumn(
        "n_shingles", F.size("words") - F.col("width") + 1
    )
    exploded = with_counts.selectExpr(
        "*",
        "explode(IF(n_shingles > 0, sequence(0, n_shingles - 1), NULL)) AS position",
    )
    return exploded.withColumn(
        "shingle", F.expr("xxhash64(slice(words, position + 1, width))")
    ).drop("words", "width")


def _prepare_benchmark_items(
    benchmark: DataFrame, settings: LeakSearchSettings
) -> DataFrame:
    """Tokenize benchmark items and drop empty ones. Items with identical word sequences share an ``item_key``."""
    tokenized = benchmark.select("item_id", _words()).filter(F.size("words") > 0)
    width = F.least(F.size("words"), F.lit(settings.shingle_words))
    return materialize(
        tokenized.withColumns({"item_key": F.xxhash64("words"), "width": width})
    )


def _weight_item_shingles(items: DataFrame) -> DataFrame:
    """Return one row per (item, shingle) with the item's ``size`` in shingles, ``n_in_item`` and ``weight``."""
    shingles = _explode_shingles(
        items.select("item_key", "words", "width").distinct()
    ).withColumnRenamed("n_shingles", "size")
    counts = shingles.groupBy("item_key", "size", "shingle").agg(
        F.count("*").alias("n_in_item")
    )
    weights = counts.groupBy("shingle").agg(
        F.ceil(MAX_SHINGLE_WEIGHT / (1 + F.log(F.count("*")))).alias("weight")
    )
    return materialize(counts.join(weights, "shingle"))


def _find_matching_shingles(
    documents: DataFrame,
    widths: list[int],
    item_shingles: DataFrame,
    settings: LeakSearchSettings,
) -> DataFrame:
    """Locate benchmark shingles per document and item ``size``, dropping groups with too few hits to match."""
    tokenized = documents.select("doc_id", text_hash(), _words())
    shingles = _explode_shingles(
        tokenized.withColumn("width", F.explode(F.lit(widths).cast("array<int>")))
    )
    vocabulary = materialize(
        item_shingles.select("shingle", "size", "weight").distinct()
    )
    if is_small(vocabulary, settings.broadcast_bytes):
        shingle_hits = shingles.join(F.broadcast(vocabulary), "shingle")
    else:
        candidates = BloomFilter(vocabulary, F.col("shingle")).admitted(
            shingles, F.col("shingle")
        )
        shingle_hits = candidates.join(vocabulary.hint("merge"), "shingle")
    # "track" is the partition key for all sliding windows of one size over one document.
    keyed_hits = shingle_hits.withColumn(
        "track", F.xxhash64("doc_id", "text_hash", "n_shingles", "size")
    ).distinct()
    with_counts = keyed_hits.withColumn(
        "n_voters", F.count("*").over(Window.partitionBy("track"))
    )
    return materialize(
        with_counts.filter(_has_enough_matches(settings)).drop("n_voters")
    )


def _has_enough_matches(settings: LeakSearchSettings) -> Column:
    """Check whether there are enough matching shingles (``n_voters``) to reach ``min_similarity``.

    Unmatched shingles carry the maximum weight, so the fraction of matching shingles is an upper bound on similarity.
    """
    return F.col("n_voters") / F.least("size", "n_shingles") >= settings.min_similarity


def _simhash_agg(over_clause: str = "") -> Column:
    """Build a weighted SimHash aggregate: a bit is set if the shingles with that bit set outweigh the rest."""
    bit_sums = ", ".join(
        f"sum(IF(shiftleft(shingle, {bit}) < 0L, weight, -weight)) {over_clause}"
        for bit in range(64)
    )
    return F.expr(
        f"aggregate(array({bit_sums}), 0L, (bits, tally) -> shiftleft(bits, 1) | BIGINT(tally > 0))"
    )


def _item_fingerprints(item_shingles: DataFrame) -> DataFrame:
    by_item = item_shingles.withColumn(
        "weight", F.col("weight") * F.col("n_in_item")
    ).groupBy("item_key", "size")
    return materialize(
        by_item.agg(
            _simhash_agg().alias("item_fingerprint"),
            F.sum("weight").alias("item_weight"),
        )
    )


def _build_sliding_windows(
    shingle_hits: DataFrame, settings: LeakSearchSettings
) -> DataFrame:
    """Fingerprint the sliding window wherever its matching shingles change, keeping windows with enough matches.

    Windows are identified by the position of their ``last`` shingle. A shingle's weight is added at its position and
    subtracted ``size`` positions later, so running sums give every fingerprint at a cost independent of item length.
    """
    window_end = F.expr("IF(sign = 1, greatest(position, size - 1), position + size)")
    signed_hits = shingle_hits.repartition("track").withColumn(
        "sign", F.explode(F.lit([1, -1]))
    )
    deltas = signed_hits.withColumns(
        {"last": window_end, "weight": F.col("sign") * F.col("weight")}
    )
    window_spec = "PARTITION BY track ORDER BY last, position"
    cumulative = f"OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
    windows = deltas.filter("last < greatest(size, n_shingles)").withColumns(
        {
            "n_voters": F.expr(f"sum(sign) {cumulative}"),
            "voted": F.expr(f"sum(weight) {cumulative}"),
            "fingerprint": _simhash_agg(cumulative),
            "complete": F.expr(
                f"lead(last) OVER ({window_spec}) IS DISTINCT FROM last"
            ),
        }
    )
    weight = F.col("voted") + MAX_SHINGLE_WEIGHT * (
        F.least("size", "n_shingles") - F.col("n_voters")
    )
    return windows.filter(F.col("complete") & _has_enough_matches(settings)).select(
        "doc_id",
        "text_hash",
        "track",
        "size",
        "last",
        "fingerprint",
        weight.alias("window_weight"),
    )


def _join_within_hamming_radius(
    windows: DataFrame, items: DataFrame, settings: LeakSearchSettings
) -> DataFrame:
    """Join each window to the items of the same size whose fingerprints are within the Hamming radius.

    With more blocks than half the radius, at least one block differs by at most one bit. The index therefore holds
    each item block and all its single-bit flips. Pairs are deduplicated by keeping only the first matching block.
    """
    n_blocks = settings.radius // 2 + 1
    spans = list(pairwise(64 * block // n_blocks for block in range(n_blocks + 1)))

    def split_blocks(bits: Column) -> Column:
        return F.array(
            *(
                F.shiftrightunsigned(F.shiftleft(bits, start), 64 - end + start)
                for start, end in spans
            )
        )

    item_blocks = items.select(
        "*",
        F.posexplode(split_blocks(F.col("item_fingerprint"))).alias("block", "exact"),
    )
    block_width = F.lit([end - start for start, end in spans])[F.col("block")]
    bit_flips = item_blocks.withColumn(
        "turn", F.explode(F.sequence(F.lit(-1), block_width - 1))
    )
    index = bit_flips.withColumn(
        "bits", F.expr("IF(turn < 0, exact, exact ^ shiftleft(1L, turn))")
    ).drop("exact", "turn")

    probes = windows.select(
        "*", F.posexplode(split_blocks(F.col("fingerprint"))).alias("block", "bits")
    )
    pairs = probes.join(
        lookup_table(index, settings.broadcast_bytes), ["size", "block", "bits"]
    )
    diff_bits = F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint"))
    first_match = (
        F.array_position(
            F.transform(split_blocks(diff_bits), lambda bits: F.bit_count(bits) <= 1),
            True,
        )
        - 1
    )
    within_radius = pairs.withColumn("distance", F.bit_count(diff_bits)).filter(
        F.col("distance") <= settings.radius
    )
    return within_radius.filter(F.col("block") == first_match).drop(
        "block", "bits", "fingerprint", "item_fingerprint"
    )


def _with_similarity(
    candidates: DataFrame,
    shingle_hits: DataFrame,
    item_shingles: DataFrame,
    settings: LeakSearchSettings,
) -> DataFrame:
    """Add the weighted Jaccard similarity of each (window, item) pair, using a running sum for the intersection.

    A shingle that occurs n times in the item counts towards the intersection from its position until it leaves the
    window or has occurred n more times.
    """
    pair_keys = ["track", "item_key"]
    bucket = F.explode(
        F.expr("array(last DIV size, (last - size + 1) DIV size)")
    ).alias("stretch")
    bucketed_hits = shingle_hits.selectExpr(
        "track", "size", "position", "shingle", "position DIV size AS stretch"
    )
    nearby_hits = bucketed_hits.join(
        candidates.select(*pair_keys, bucket).distinct(), ["track", "stretch"]
    )
    shared_shingles = nearby_hits.join(
        lookup_table(item_shingles.drop("size"), settings.broadcast_bytes),
        ["item_key", "shingle"],
    )

    occurrence_slot = F.row_number().over(
        Window.partitionBy(*pair_keys, "shingle").orderBy("position")
    ) % F.col("n_in_item")
    replaced_at = F.lead("position").over(
        Window.partitionBy(*pair_keys, "shingle", "turn").orderBy("position")
    )
    intervals = shared_shingles.withColumn("turn", occurrence_slot).withColumn(
        "until", F.least(replaced_at, F.col("position") + F.col("size"))
    )
    deltas = intervals.selectExpr(
        *pair_keys, "stack(2, position, weight, until, -weight) AS (last, change)"
    )

    cumulative = Window.partitionBy(*pair_keys).orderBy("last")
    running_totals = candidates.unionByName(
        deltas, allowMissingColumns=True
    ).withColumn("shared", F.sum("change").over(cumulative))
    similarity = F.expr("shared / (window_weight + item_weight - shared)")
    return running_totals.filter("change IS NULL").withColumn("similarity", similarity)
